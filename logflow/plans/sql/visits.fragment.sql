-- Valid visit records with their name and whether it is on the block list.
visit_flagged AS (
  SELECT arrived_at, value, string_split(value, ',')[2] AS name,
    string_split(value, ',')[2] IN (SELECT name FROM blocked_names) AS blocked
  FROM visit_lines
  WHERE regexp_matches(value, '^[^,]*,+[^,]')
)
