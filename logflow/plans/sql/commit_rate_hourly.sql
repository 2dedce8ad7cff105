SELECT group_id, topic,
  make_timestamp(epoch_us(committed_at) - epoch_us(committed_at) % 3600000000) AS hour,
  count(*)::BIGINT AS commits, sum(until_offset - from_offset)::BIGINT AS offsets_committed
FROM (SELECT DISTINCT topic, group_id, "partition", from_offset, until_offset, committed_at
      FROM offset_store)
GROUP BY 1, 2, 3
