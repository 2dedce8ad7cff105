SELECT b.topic, b."partition", coalesce(c.until_offset, b.first_offset) AS start_offset,
  CASE WHEN c.until_offset IS NULL THEN 'earliest' ELSE 'stored' END AS source
FROM topic_bounds b
LEFT JOIN store_current c
  ON c.topic = b.topic AND c."partition" = b."partition" AND c.group_id = 'clicks-counter'
WHERE b.topic = 'weblog'
