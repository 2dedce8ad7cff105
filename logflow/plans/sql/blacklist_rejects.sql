SELECT arrived_at, value FROM visit_lines
WHERE value IS NULL OR NOT regexp_matches(value, '^[^,]*,+[^,]')
