-- Every distinct access-log message, decoded and taken apart, with the first
-- rule it breaks (NULL when accepted). Invalid UTF-8 bytes (0xFF) become U+FFFD.
weblog_distinct AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM weblog_messages
),
weblog_decoded AS (
  SELECT topic, "partition", "offset", "timestamp",
    decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'),
      lambda b: CASE WHEN b = 'FF' THEN 'EFBFBD' ELSE b END), ''))) AS line
  FROM weblog_distinct
),
weblog_fields AS (
  SELECT *, string_split(line, chr(9)) AS f,
    regexp_matches(line, '^([^\t]*\t){4}\t*[^\t]') AS fields_ok
  FROM weblog_decoded
),
weblog_parts AS (
  SELECT *, f[1] AS ip, f[2] AS time_text, f[5] AS referer,
    CASE WHEN regexp_matches(f[3], '^[^ ]* +[^ ]') THEN string_split(f[3], ' ')[2] END AS url,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS status_code
  FROM weblog_fields
),
weblog_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text,
              '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN NOT starts_with(url, '/class') THEN 0
         WHEN regexp_full_match(string_split(url, '/')[3], '([+-]?[0-9]+)\.[^.]*')
         THEN TRY_CAST(regexp_extract(string_split(url, '/')[3], '^([+-]?[0-9]+)\.', 1) AS INTEGER)
    END AS course_id
  FROM weblog_parts
),
weblog_parsed AS (
  SELECT topic, "partition", "offset", "timestamp", line, ip, url, status_code, referer, ts,
    course_id, strftime(ts, '%Y%m%d%H%M%S') AS time, strftime(ts, '%Y%m%d') AS day,
    CASE WHEN line IS NULL THEN 'null_value'
         WHEN NOT fields_ok THEN 'too_few_fields'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN url IS NULL THEN 'bad_url'
         WHEN status_code IS NULL THEN 'bad_status'
         WHEN course_id IS NULL THEN 'bad_course_id' END AS reason
  FROM weblog_typed
),
weblog_requests AS (
  SELECT *, regexp_extract(replace(referer, '//', '/'), '^[^/]*/([^/]*)/+[^/]', 1) AS host
  FROM weblog_parsed WHERE reason IS NULL
),
weblog_clicks AS (
  SELECT * FROM weblog_requests WHERE course_id <> 0
)
