SELECT day, host, course_id, day || '_' || host || '_' || course_id::VARCHAR AS row_key,
  count(*)::BIGINT AS click_count
FROM weblog_clicks WHERE host <> '' GROUP BY day, host, course_id
