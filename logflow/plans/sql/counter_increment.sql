SELECT coalesce(s.store, d.store) AS store, coalesce(s.row_key, d.row_key) AS row_key,
  (coalesce(s.click_count, 0) + coalesce(d.delta, 0))::BIGINT AS click_count
FROM (SELECT store, row_key, click_count FROM counter_typed
      WHERE regexp_full_match(day, '[0-9]{8}') AND course_id IS NOT NULL) s
FULL OUTER JOIN (
  SELECT 'course_clicks' AS store, day || '_' || course_id::VARCHAR AS row_key, count(*) AS delta
  FROM weblog_clicks GROUP BY day, course_id
  UNION ALL
  SELECT 'search_clicks', day || '_' || host || '_' || course_id::VARCHAR, count(*)
  FROM weblog_clicks WHERE host <> '' GROUP BY day, host, course_id) d
ON s.store = d.store AND s.row_key = d.row_key
