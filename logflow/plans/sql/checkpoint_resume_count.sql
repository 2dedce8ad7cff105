SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 10000000) AS batch_start,
  count(*)::BIGINT AS messages
FROM burst_distinct GROUP BY 1
