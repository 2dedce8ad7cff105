WITH hourly AS (
  SELECT course_id, date_trunc('hour', ts) AS hour, count(*) AS clicks
  FROM weblog_clicks
  WHERE ts >= TIMESTAMP '2026-03-02 00:00:00' AND ts < TIMESTAMP '2026-03-30 00:00:00'
  GROUP BY ALL
),
stats AS (
  SELECT course_id, sum(clicks)::HUGEINT AS s, sum(clicks * clicks)::HUGEINT AS q
  FROM hourly GROUP BY course_id HAVING sum(clicks) >= 100
)
SELECT h.course_id, h.hour, h.clicks::BIGINT AS clicks, s::DOUBLE / 672 AS mean,
  sqrt((q * 672 - s * s)::DOUBLE) / 672 AS stddev
FROM hourly h JOIN stats USING (course_id)
WHERE h.clicks * 672 - s > 0 AND (h.clicks * 672 - s) * (h.clicks * 672 - s) > 9 * (q * 672 - s * s)
