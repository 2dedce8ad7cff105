SELECT day, rank::INTEGER AS rank, course_id, click_count FROM (
  SELECT day, course_id, count(*)::BIGINT AS click_count,
    row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, course_id) AS rank
  FROM weblog_clicks GROUP BY day, course_id)
WHERE rank <= 10
