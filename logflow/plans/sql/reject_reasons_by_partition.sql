SELECT topic, "partition", reason, count(*)::BIGINT AS rejects,
  count(*)::DOUBLE / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY topic, "partition") AS total FROM weblog_parsed)
WHERE reason IS NOT NULL
GROUP BY topic, "partition", reason
