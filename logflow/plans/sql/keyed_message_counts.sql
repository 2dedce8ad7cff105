SELECT decode(key) AS key, count(*)::BIGINT AS messages, min("timestamp") AS first_ts,
  max("timestamp") AS last_ts
FROM burst_distinct GROUP BY 1
