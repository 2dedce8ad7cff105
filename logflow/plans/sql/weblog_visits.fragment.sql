-- Every accepted request with its place among the client's requests and the
-- number of its visit; more than 30 idle minutes start a new one.
weblog_visits AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY ip ORDER BY place) AS visit
  FROM (SELECT *, row_number() OVER w AS place, lag(ts) OVER w AS before FROM weblog_requests
        WINDOW w AS (PARTITION BY ip ORDER BY ts, encode(topic), "partition", "offset"))
)
