SELECT make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 10000000) AS batch_start,
  word, count(*)::BIGINT AS count
FROM agent_tokens GROUP BY 1, 2
