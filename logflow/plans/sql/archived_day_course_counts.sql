SELECT course_id, count(*)::BIGINT AS click_count FROM weblog_clicks WHERE day = '20260315'
GROUP BY course_id
