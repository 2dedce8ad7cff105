SELECT day, strftime(timezone('UTC', "timestamp"), '%Y%m%d') AS arrival_day,
  date_diff('day', strptime(day, '%Y%m%d')::DATE,
            strptime(strftime(timezone('UTC', "timestamp"), '%Y%m%d'), '%Y%m%d')::DATE)::INTEGER AS days_late,
  count(*)::BIGINT AS clicks
FROM weblog_clicks GROUP BY 1, 2, 3
