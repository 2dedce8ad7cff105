SELECT DISTINCT m.topic, m."partition", m."offset", m."timestamp", m.key, m.value
FROM weblog_messages m
JOIN topic_bounds b ON b.topic = m.topic AND b."partition" = m."partition"
LEFT JOIN store_current c
  ON c.topic = m.topic AND c."partition" = m."partition" AND c.group_id = 'clicks-counter'
WHERE m.topic = 'weblog' AND m."offset" >= coalesce(c.until_offset, b.first_offset)
