WITH gaps AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM visitor_requests WINDOW w AS (PARTITION BY ip ORDER BY ts, topic, "partition", "offset")
),
numbered AS (
  SELECT *, sum(opens) OVER (w ROWS UNBOUNDED PRECEDING) AS visit, row_number() OVER w AS place
  FROM gaps WINDOW w AS (PARTITION BY ip ORDER BY ts, topic, "partition", "offset")
),
visits AS (
  SELECT min(ts) AS start, arg_min(host, place) AS host,
    min(place) FILTER (course_id <> 0) AS course,
    max(place) FILTER (starts_with(url, '/learn/')) AS lesson
  FROM numbered GROUP BY ip, visit
)
SELECT strftime(start, '%Y%m%d') AS day, host, count(*)::BIGINT AS visits,
  count(course)::BIGINT AS course_visits,
  count(*) FILTER (lesson > course)::BIGINT AS lesson_visits
FROM visits GROUP BY 1, 2
