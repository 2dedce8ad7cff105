WITH gaps AS (
  SELECT ip, ts, course_id,
    CASE WHEN ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) <= INTERVAL 30 MINUTE
         THEN 0 ELSE 1 END AS opens
  FROM visitor_clicks
),
opened AS (
  SELECT DISTINCT ip, session, course_id FROM (
    SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY ts, opens DESC ROWS UNBOUNDED PRECEDING)
      AS session FROM gaps)
),
pairs AS (
  SELECT a.course_id, b.course_id AS related_id, count(*) AS shared
  FROM opened a JOIN opened b ON a.ip = b.ip AND a.session = b.session
    AND a.course_id <> b.course_id GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY shared DESC, related_id) AS rank
  FROM pairs
)
SELECT course_id, rank::INTEGER AS rank, related_id, shared::BIGINT AS shared_sessions,
  shared / (SELECT count(*) FROM opened o WHERE o.course_id = ranked.course_id)::DOUBLE AS share
FROM ranked WHERE rank <= 10
