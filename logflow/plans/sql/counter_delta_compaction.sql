SELECT store, row_key, day, click_count,
  (SELECT make_timestamp(max(epoch_us("timestamp") - epoch_us("timestamp") % 10000000))
   FROM weblog_clicks) AS last_batch_start
FROM (
  SELECT 'course_clicks' AS store, day || '_' || course_id::VARCHAR AS row_key, day,
    count(*)::BIGINT AS click_count
  FROM weblog_clicks GROUP BY day, course_id
  UNION ALL
  SELECT 'search_clicks', day || '_' || host || '_' || course_id::VARCHAR, day, count(*)::BIGINT
  FROM weblog_clicks WHERE host <> '' GROUP BY day, host, course_id)
