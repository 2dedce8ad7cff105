WITH commits AS (
  SELECT DISTINCT * FROM offset_store WHERE until_offset > from_offset
),
held AS (
  SELECT DISTINCT topic, "partition", "offset"
  FROM (SELECT topic, "partition", "offset" FROM weblog_messages
        UNION ALL SELECT topic, "partition", "offset" FROM wordfeed_messages)
),
extent AS (
  SELECT topic, group_id, "partition", min(a) AS first_offset, max(b) AS end_offset FROM (
    SELECT topic, group_id, "partition", from_offset AS a, until_offset AS b FROM commits
    UNION ALL
    SELECT g.topic, group_id, "partition", first_offset, end_offset
    FROM (SELECT DISTINCT topic, group_id FROM offset_store) g JOIN topic_bounds USING (topic))
  GROUP BY topic, group_id, "partition"
),
single AS (  -- every offset by itself
  SELECT topic, group_id, "partition", unnest(range(first_offset, end_offset)) AS o FROM extent
),
counted AS (
  SELECT s.topic, s.group_id, s."partition", s.o, count(c.topic) AS commits
  FROM single s LEFT JOIN commits c ON c.topic = s.topic AND c.group_id = s.group_id
    AND c."partition" = s."partition" AND s.o >= c.from_offset AND s.o < c.until_offset
  GROUP BY ALL
),
runs AS (
  SELECT c.*, h."offset" IS NOT NULL AS held,
    o - row_number() OVER (PARTITION BY c.topic, group_id, c."partition", commits ORDER BY o) AS run
  FROM counted c
  LEFT JOIN held h ON h.topic = c.topic AND h."partition" = c."partition" AND h."offset" = c.o
)
SELECT topic, group_id, "partition", min(o) AS from_offset, max(o) + 1 AS until_offset, commits,
  count_if(held)::BIGINT AS messages
FROM runs GROUP BY topic, group_id, "partition", commits, run
