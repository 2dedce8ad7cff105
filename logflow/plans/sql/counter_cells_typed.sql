SELECT * FROM counter_typed
WHERE regexp_full_match(day, '[0-9]{8}') AND course_id IS NOT NULL
