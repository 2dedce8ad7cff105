SELECT course_id, count(*)::BIGINT AS click_count
FROM weblog_clicks
WHERE "timestamp" <= TIMESTAMPTZ '2026-03-15 12:00:00+00' AND day = '20260315'
GROUP BY course_id
