SELECT strftime(session_start, '%Y%m%d') AS day, count(*)::BIGINT AS sessions,
  avg(epoch(session_end) - epoch(session_start)) AS mean_seconds,
  max(epoch(session_end) - epoch(session_start)) AS max_seconds,
  avg(CASE WHEN clicks = 1 THEN 1.0 ELSE 0.0 END) AS single_click_share,
  avg(clicks::DOUBLE) AS mean_clicks
FROM (
  SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS clicks
  FROM (
    SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
    FROM (
      SELECT ip, ts,
        CASE WHEN lag(ts) OVER (PARTITION BY ip ORDER BY ts) IS NULL
               OR ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) > INTERVAL 30 MINUTE
             THEN 1 ELSE 0 END AS new_session
      FROM weblog_clicks))
  GROUP BY ip, sid)
GROUP BY 1
