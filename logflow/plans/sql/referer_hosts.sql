SELECT referer, any_value(host) AS host, count(*)::BIGINT AS clicks FROM weblog_clicks GROUP BY referer
