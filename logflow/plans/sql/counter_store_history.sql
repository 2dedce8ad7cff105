WITH v AS (
  SELECT DISTINCT store, row_key, version, batch_id,
    (('0x' || hex(value))::UBIGINT::HUGEINT
     - CASE WHEN ('0x' || hex(value))::UBIGINT >= 9223372036854775808
            THEN 18446744073709551616 ELSE 0 END)::BIGINT AS click_count
  FROM counter_versions
  WHERE family = 'info' AND qualifier = 'click_count' AND octet_length(value) = 8
), a AS (
  SELECT *, click_count - lag(click_count, 1, 0) OVER w AS added,
    EXISTS (SELECT 1 FROM v o WHERE o.store = v.store AND o.row_key = v.row_key
            AND o.batch_id = v.batch_id AND o.version < v.version) AS replay
  FROM v
  WINDOW w AS (PARTITION BY store, row_key ORDER BY version, click_count, batch_id)
)
SELECT store, row_key, version, click_count, batch_id, added, replay,
  sum(CASE WHEN replay THEN 0 ELSE added END) OVER (
    PARTITION BY store, row_key ORDER BY version, click_count, batch_id)::BIGINT AS once_count
FROM a
