-- Agent event bodies decoded (0xFF bytes become U+FFFD) and trimmed of
-- characters U+0000..U+0020 at both ends.
agent_lines AS (
  SELECT received_at, headers['source'] AS source, body,
    regexp_replace(
      decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(body), '..'),
        lambda b: CASE WHEN b = 'FF' THEN 'EFBFBD' ELSE b END), ''))),
      '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
  FROM agent_events
),
agent_tokens AS (
  SELECT received_at, unnest(CASE WHEN line = '' THEN ['']
      WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
      ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM agent_lines WHERE body IS NOT NULL
)
