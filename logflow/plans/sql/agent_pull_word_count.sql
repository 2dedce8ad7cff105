SELECT word, count(*)::BIGINT AS total FROM agent_tokens GROUP BY word
