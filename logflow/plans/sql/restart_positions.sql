SELECT group_id, topic,
  '{"' || topic || '":{' || string_agg('"' || "partition" || '":' || start, ',' ORDER BY "partition") || '}}' AS positions,
  sum(unread)::BIGINT AS unread
FROM (
  SELECT g.group_id, m.topic, m."partition", coalesce(c.until_offset, -2) AS start,
    count(DISTINCT m."offset") FILTER (m."offset" >= coalesce(c.until_offset, 0)) AS unread
  FROM (SELECT DISTINCT group_id, topic FROM offset_store) g
  JOIN (SELECT topic, "partition", "offset" FROM weblog_messages
        UNION ALL SELECT topic, "partition", "offset" FROM wordfeed_messages) m USING (topic)
  LEFT JOIN store_current c
    ON c.group_id = g.group_id AND c.topic = m.topic AND c."partition" = m."partition"
  GROUP BY ALL)
GROUP BY group_id, topic
