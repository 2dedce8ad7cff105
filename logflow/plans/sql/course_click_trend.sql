WITH daily AS (
  SELECT course_id, date_diff('day', DATE '2026-03-02', strptime(day, '%Y%m%d')::DATE) AS x,
    count(*) AS y
  FROM weblog_clicks GROUP BY ALL
),
in_range AS (SELECT * FROM daily WHERE x BETWEEN 0 AND 27),
fitted AS (SELECT course_id FROM in_range GROUP BY course_id HAVING count(*) >= 7),
grid AS (
  SELECT f.course_id, g.x::DOUBLE AS x, coalesce(i.y, 0)::DOUBLE AS y
  FROM fitted f CROSS JOIN (SELECT unnest(range(28)) AS x) g
  LEFT JOIN in_range i ON i.course_id = f.course_id AND i.x = g.x
)
SELECT course_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
  regr_intercept(y, x) + 28 * regr_slope(y, x) AS forecast,
  CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM grid GROUP BY course_id
