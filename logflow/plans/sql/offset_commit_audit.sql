SELECT topic, group_id, "partition", from_offset, until_offset, committed_at, copies,
  CASE WHEN end_offset IS NULL THEN 'unknown_partition'
       WHEN from_offset = until_offset THEN 'empty'
       WHEN until_offset > end_offset THEN 'beyond_end'
       WHEN from_offset = prev_from AND until_offset = prev_until THEN 'repeat'
       WHEN from_offset > prev_until THEN 'gap'
       WHEN from_offset < prev_until THEN 'overlap'
       ELSE 'ok' END AS status
FROM (
  SELECT s.*, b.end_offset,
    lag(from_offset) OVER w AS prev_from, lag(until_offset) OVER w AS prev_until
  FROM (SELECT topic, group_id, "partition", from_offset, until_offset, committed_at,
               count(*)::BIGINT AS copies
        FROM offset_store GROUP BY ALL) s
  LEFT JOIN topic_bounds b ON b.topic = s.topic AND b."partition" = s."partition"
  WINDOW w AS (PARTITION BY s.topic, s.group_id, s."partition"
               ORDER BY committed_at, from_offset, until_offset))
