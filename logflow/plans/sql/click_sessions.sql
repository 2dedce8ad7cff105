SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS clicks,
  count(DISTINCT course_id)::BIGINT AS courses
FROM (
  SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM (
    SELECT ip, ts, course_id,
      CASE WHEN lag(ts) OVER (PARTITION BY ip ORDER BY ts) IS NULL
             OR ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) > INTERVAL 30 MINUTE
           THEN 1 ELSE 0 END AS new_session
    FROM weblog_clicks))
GROUP BY ip, sid
