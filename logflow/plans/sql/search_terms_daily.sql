SELECT day, host, term, count(*)::BIGINT AS clicks FROM (
  SELECT day, host,
    trim(regexp_replace(substr(referer, strpos(referer, '=') + 1), '\r*"?\r*$', ''), ' ') AS term
  FROM weblog_clicks WHERE host <> '' AND strpos(referer, '=') > 0)
WHERE term <> ''
GROUP BY day, host, term
