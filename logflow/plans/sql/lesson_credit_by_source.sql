WITH visits AS (
  SELECT ip, visit, min(ts) AS start, strftime(min(ts), '%Y%m%d') AS day, arg_min(host, place) AS host,
    bool_or(starts_with(url, '/learn/')) AS lesson
  FROM visitor_visits GROUP BY ip, visit
),
touches AS (
  SELECT v.ip, v.visit, v.day, t.host, count(*) OVER (PARTITION BY v.ip, v.visit) AS n
  FROM visits v JOIN visits t ON t.ip = v.ip AND t.start BETWEEN v.start - INTERVAL 168 HOUR AND v.start
  WHERE v.lesson
)
SELECT day, host, sum(1.0::DOUBLE / n) AS credit,
  count(DISTINCT ip || '/' || visit::VARCHAR)::BIGINT AS lesson_visits
FROM touches GROUP BY day, host
