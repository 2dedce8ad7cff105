SELECT make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000) AS batch_start,
  word, count(*)::BIGINT AS total
FROM socket_tokens GROUP BY 1, 2
