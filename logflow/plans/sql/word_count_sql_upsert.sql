SELECT word, count(*)::BIGINT AS wordcount FROM socket_tokens GROUP BY word
