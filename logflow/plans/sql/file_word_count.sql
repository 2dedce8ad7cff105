SELECT token AS word, count(*)::BIGINT AS total
FROM drop_tokens JOIN drop_latest USING (path, modified_at)
WHERE ends_with(path, '.tsv')
GROUP BY token
