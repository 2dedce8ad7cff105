WITH ontime AS (
  SELECT ip, ts, url, row_number() OVER w AS place, lag(ts) OVER w AS before
  FROM visitor_requests WHERE "timestamp" <= ts + INTERVAL 1 HOUR
  WINDOW w AS (PARTITION BY ip ORDER BY ts, encode(topic), "partition", "offset")
),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY ip ORDER BY place) AS visit
  FROM ontime
)
SELECT ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*)::BIGINT AS requests,
  arg_min(url, place) AS entry_url, arg_max(url, place) AS exit_url
FROM numbered GROUP BY ip, visit
HAVING max(ts) + INTERVAL 90 MINUTE < (SELECT max("timestamp") FROM visitor_messages)
