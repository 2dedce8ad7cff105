-- Valid counter cells decoded as 8-byte big-endian signed integers, and the
-- current counter per (store, row_key) when its top version holds one value.
counter_valid AS (
  SELECT store, row_key, version,
    CASE WHEN ('0x' || hex(value))::UBIGINT >= 9223372036854775808
         THEN (('0x' || hex(value))::UBIGINT::HUGEINT - 18446744073709551616)::BIGINT
         ELSE ('0x' || hex(value))::UBIGINT::BIGINT END AS v
  FROM counter_versions
  WHERE family = 'info' AND qualifier = 'click_count' AND octet_length(value) = 8
),
counter_current AS (
  SELECT c.store, c.row_key, c.version, min(c.v) AS click_count
  FROM counter_valid c
  JOIN (SELECT store, row_key, max(version) AS version FROM counter_valid GROUP BY ALL) t
    USING (store, row_key, version)
  GROUP BY c.store, c.row_key, c.version
  HAVING count(DISTINCT c.v) = 1
),
counter_typed AS (
  SELECT store, row_key, string_split(row_key, '_')[1] AS day,
    CASE WHEN store = 'search_clicks'
         THEN array_to_string(string_split(row_key, '_')[2:-2], '_') END AS host,
    CASE WHEN regexp_full_match(regexp_extract(row_key, '[^_]*$'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_extract(row_key, '[^_]*$') AS INTEGER) END AS course_id,
    click_count, version
  FROM counter_current
  WHERE len(string_split(row_key, '_')) >= CASE WHEN store = 'search_clicks' THEN 3 ELSE 2 END
)
