SELECT day, course_id, day || '_' || course_id::VARCHAR AS row_key, count(*)::BIGINT AS click_count
FROM weblog_clicks GROUP BY day, course_id
