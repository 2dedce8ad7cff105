SELECT make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 60000000) AS minute,
  source, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE body IS NULL OR line = '')::BIGINT AS empty_bodies
FROM agent_lines GROUP BY 1, 2
