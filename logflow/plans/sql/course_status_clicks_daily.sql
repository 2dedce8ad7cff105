SELECT day, course_id, status_code, count(*)::BIGINT AS click_count
FROM weblog_clicks GROUP BY day, course_id, status_code
