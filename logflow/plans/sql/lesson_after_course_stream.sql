WITH ontime AS (
  SELECT * FROM visitor_requests WHERE "timestamp" <= ts + INTERVAL 72 HOUR
),
pairs AS (
  SELECT c.topic, c."partition", c."offset", c.ip, c.ts, c.course_id, l.ts AS lesson_ts,
    l.url AS lesson_url, row_number() OVER (PARTITION BY c.topic, c."partition", c."offset"
      ORDER BY l.ts, encode(l.topic), l."partition", l."offset") AS place
  FROM ontime c JOIN ontime l ON l.ip = c.ip AND l.ts BETWEEN c.ts AND c.ts + INTERVAL 15 MINUTE
  WHERE c.course_id <> 0 AND starts_with(l.url, '/learn/')
)
SELECT * EXCLUDE (place) FROM pairs WHERE place = 1
