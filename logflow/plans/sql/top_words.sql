SELECT row_number() OVER (ORDER BY total DESC, word)::INTEGER AS rank, word, total FROM (
  SELECT token AS word, count(*)::BIGINT AS total
  FROM drop_tokens JOIN drop_latest USING (path, modified_at)
  WHERE token <> '' GROUP BY token)
ORDER BY total DESC, word LIMIT 100
