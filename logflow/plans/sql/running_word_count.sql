SELECT word, count(*)::BIGINT AS total FROM socket_tokens GROUP BY word
