WITH ticks AS (
  SELECT DISTINCT "partition", "offset", "timestamp" FROM wordfeed_messages WHERE topic = 'ticks'
),
slots AS (SELECT epoch_us("timestamp") // 10000000 AS slot FROM ticks),
grid AS (SELECT unnest(range(min(slot), max(slot) + 1)) AS slot FROM slots)
SELECT make_timestamp(g.slot * 10000000) AS batch_start, count(s.slot)::BIGINT AS messages
FROM grid g LEFT JOIN slots s ON s.slot = g.slot
GROUP BY g.slot
