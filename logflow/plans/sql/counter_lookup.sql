SELECT k.row_key, coalesce(t.click_count, 0)::BIGINT AS click_count
FROM (SELECT DISTINCT strftime(d, '%Y%m%d') || '_' || c::VARCHAR AS row_key
      FROM (SELECT unnest(generate_series(DATE '2026-02-16', DATE '2026-03-03', INTERVAL 1 DAY)) AS d),
           (SELECT unnest([145, 1]) AS c)) k
LEFT JOIN (SELECT row_key, click_count FROM counter_typed
           WHERE store = 'course_clicks' AND regexp_full_match(day, '[0-9]{8}')
             AND course_id IS NOT NULL) t USING (row_key)
