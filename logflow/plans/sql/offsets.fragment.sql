-- Partitions present in the landed topics, and the current row of each
-- (topic, group, partition) in the offset store.
topic_bounds AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
  FROM (SELECT topic, "partition", "offset" FROM weblog_messages
        UNION ALL SELECT topic, "partition", "offset" FROM wordfeed_messages)
  GROUP BY topic, "partition"
),
store_current AS (
  SELECT topic, group_id, "partition", from_offset, until_offset, committed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, group_id, "partition"
                                 ORDER BY committed_at DESC, until_offset DESC, from_offset DESC) AS rn
    FROM offset_store)
  WHERE rn = 1
),
burst_distinct AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key FROM wordfeed_messages
  WHERE topic = 'burst'
)
