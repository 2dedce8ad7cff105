SELECT make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 5000000) AS batch_start,
  word, count(*)::BIGINT AS count
FROM socket_tokens GROUP BY 1, 2
