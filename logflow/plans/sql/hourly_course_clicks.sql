SELECT date_trunc('hour', ts) AS window_start, course_id, count(*)::BIGINT AS clicks
FROM weblog_clicks GROUP BY 1, 2
