SELECT ip, count(*)::BIGINT AS clicks, min(ts) AS first_seen, max(ts) AS last_seen,
  (max({'t': ts, 'a': encode(topic), 'b': "partition", 'c': "offset", 'course': course_id})).course
    AS last_course_id
FROM visitor_clicks GROUP BY ip
