-- Tokens of socket lines split on single spaces: '' gives one empty token,
-- trailing spaces are dropped, a line of spaces gives none.
socket_tokens AS (
  SELECT arrived_at, unnest(CASE WHEN value = '' THEN ['']
      WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
      ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM socket_lines
)
