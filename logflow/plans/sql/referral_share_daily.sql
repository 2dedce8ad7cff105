SELECT day, course_id, count(*)::BIGINT AS clicks,
  count(*) FILTER (WHERE host <> '')::BIGINT AS referred_clicks,
  (count(*) FILTER (WHERE host <> ''))::DOUBLE / count(*) AS share
FROM weblog_clicks GROUP BY day, course_id
