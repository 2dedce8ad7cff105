SELECT g.group_id, g.topic, b."partition", b.end_offset, c.until_offset AS committed_offset,
  b.end_offset - coalesce(c.until_offset, b.first_offset) AS lag
FROM (SELECT DISTINCT group_id, topic FROM offset_store) g
JOIN topic_bounds b ON b.topic = g.topic
LEFT JOIN store_current c
  ON c.group_id = g.group_id AND c.topic = g.topic AND c."partition" = b."partition"
