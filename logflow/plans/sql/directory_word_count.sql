SELECT make_timestamp(epoch_us(modified_at) - epoch_us(modified_at) % 10000000) AS batch_start,
  token AS word, count(*)::BIGINT AS count
FROM drop_tokens JOIN drop_earliest USING (path, modified_at)
WHERE ends_with(path, '.csv')
GROUP BY 1, 2
