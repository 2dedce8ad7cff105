SELECT make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000 - s * 1000000) AS window_start,
  word, count(*)::BIGINT AS count
FROM socket_tokens, (SELECT unnest([0, 10, 20]) AS s)
GROUP BY 1, 2
