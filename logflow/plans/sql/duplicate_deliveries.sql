SELECT topic, "partition", sum(n)::BIGINT AS rows, count(*)::BIGINT AS messages,
  count(*) FILTER (WHERE n > 1)::BIGINT AS duplicated, (sum(n) - count(*))::BIGINT AS extra_rows
FROM (SELECT topic, "partition", "offset", count(*) AS n
      FROM (SELECT topic, "partition", "offset" FROM weblog_messages
            UNION ALL SELECT topic, "partition", "offset" FROM wordfeed_messages)
      GROUP BY ALL)
GROUP BY topic, "partition"
