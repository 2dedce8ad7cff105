SELECT topic, "partition", count(*)::BIGINT AS messages FROM burst_distinct GROUP BY ALL
