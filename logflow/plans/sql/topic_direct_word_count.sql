SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 10000000) AS batch_start,
  word, count(*)::BIGINT AS count
FROM wordfeed_tokens GROUP BY 1, 2
