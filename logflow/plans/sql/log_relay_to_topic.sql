SELECT path, line_no, 'relay' AS topic, NULL::BLOB AS key, encode(value) AS value
FROM text_drops JOIN drop_earliest USING (path, modified_at)
