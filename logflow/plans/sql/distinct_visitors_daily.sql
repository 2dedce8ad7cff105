SELECT day, course_id, count(DISTINCT ip)::BIGINT AS visitors, count(*)::BIGINT AS clicks
FROM weblog_clicks GROUP BY day, course_id
