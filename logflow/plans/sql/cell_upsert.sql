SELECT store, row_key, family, qualifier,
  CASE WHEN count(DISTINCT value) = 1 THEN min(value) END AS value,
  version, count(DISTINCT value) > 1 AS conflict
FROM counter_cells
JOIN (SELECT store, row_key, family, qualifier, max(version) AS version
      FROM counter_cells GROUP BY ALL) USING (store, row_key, family, qualifier, version)
GROUP BY store, row_key, family, qualifier, version
