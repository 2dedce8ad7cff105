SELECT day, count(*)::BIGINT AS visitors,
  count(*) FILTER (WHERE day = first_day)::BIGINT AS new_visitors,
  count(*) FILTER (WHERE day <> first_day)::BIGINT AS returning_visitors
FROM (SELECT DISTINCT day, ip, min(day) OVER (PARTITION BY ip) AS first_day FROM weblog_clicks)
GROUP BY day
