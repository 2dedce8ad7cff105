-- Words of the 'wordfeed' topic: each (partition, offset) once, NULL values skipped.
wordfeed_distinct AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS value
  FROM wordfeed_messages WHERE topic = 'wordfeed' AND value IS NOT NULL
),
wordfeed_tokens AS (
  SELECT "timestamp", unnest(CASE WHEN value = '' THEN ['']
      WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
      ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM wordfeed_distinct
)
