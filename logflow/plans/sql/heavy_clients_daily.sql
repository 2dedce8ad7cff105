SELECT day, rank::INTEGER AS rank, ip, clicks FROM (
  SELECT day, ip, count(*)::BIGINT AS clicks,
    row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, encode(ip)) AS rank
  FROM weblog_clicks GROUP BY day, ip)
WHERE rank <= 10
