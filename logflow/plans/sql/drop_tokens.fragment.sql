-- Tokens of landed text lines with the delimiter their file suffix implies.
drop_lines AS (
  SELECT path, modified_at, line_no, value,
    CASE WHEN ends_with(path, '.csv') THEN ',' WHEN ends_with(path, '.tsv') THEN chr(9)
         WHEN ends_with(path, '.txt') THEN ' ' END AS d
  FROM text_drops
),
drop_tokens AS (
  SELECT path, modified_at, line_no, unnest(toks) AS token, unnest(range(len(toks))) AS pos
  FROM (SELECT *, CASE WHEN value = '' THEN [''] WHEN rtrim(value, d) = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, d), d) END AS toks
        FROM drop_lines WHERE d IS NOT NULL)
),
drop_latest AS (
  SELECT path, max(modified_at) AS modified_at FROM text_drops GROUP BY path
),
drop_earliest AS (
  SELECT path, min(modified_at) AS modified_at FROM text_drops GROUP BY path
)
