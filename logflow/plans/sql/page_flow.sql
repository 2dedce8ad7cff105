WITH pages AS (
  SELECT ip, visit, place, string_split(url, '?')[1] AS page FROM visitor_visits
),
moves AS (
  SELECT page, lead(page) OVER (PARTITION BY ip, visit ORDER BY place) AS next_page FROM pages
  UNION ALL
  SELECT NULL, arg_min(page, place) FROM pages GROUP BY ip, visit
)
SELECT page, next_page, count(*)::BIGINT AS moves,
  count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM moves GROUP BY page, next_page
