SELECT date_trunc('minute', ts) - to_minutes(back) AS window_start, count(DISTINCT ip)::BIGINT AS visitors
FROM visitor_requests, (SELECT unnest(range(5))::INTEGER AS back)
GROUP BY window_start
