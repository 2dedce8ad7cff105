SELECT 'day' AS level, day AS period, course_id, count(*)::BIGINT AS click_count
FROM weblog_clicks GROUP BY day, course_id
UNION ALL
SELECT 'week', strftime(date_trunc('week', strptime(day, '%Y%m%d')), '%Y%m%d'), course_id,
  count(*)::BIGINT
FROM weblog_clicks GROUP BY 2, course_id
UNION ALL
SELECT 'all', '', course_id, count(*)::BIGINT FROM weblog_clicks GROUP BY course_id
