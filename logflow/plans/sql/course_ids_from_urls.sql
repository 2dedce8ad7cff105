SELECT url, any_value(course_id) AS course_id, count(*)::BIGINT AS messages
FROM weblog_parsed
WHERE line IS NOT NULL AND regexp_matches(line, '^([^\t]*\t){4}\t*[^\t]') AND url IS NOT NULL
GROUP BY url
