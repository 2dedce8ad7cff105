SELECT string_split(value, ',')[1] AS day, name, count(*)::BIGINT AS visits
FROM visit_flagged WHERE NOT blocked GROUP BY 1, 2
