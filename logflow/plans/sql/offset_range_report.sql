SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 10000000) AS batch_start,
  topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
  count(*)::BIGINT AS messages
FROM burst_distinct GROUP BY 1, 2, 3
