SELECT topic, "partition", "offset", ip, time, ts, day, course_id, status_code, referer
FROM weblog_clicks
