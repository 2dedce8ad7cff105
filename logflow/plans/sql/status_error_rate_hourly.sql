SELECT date_trunc('hour', ts) AS hour, count(*)::BIGINT AS requests,
  count(*) FILTER (WHERE status_code BETWEEN 400 AND 499)::BIGINT AS client_errors,
  count(*) FILTER (WHERE status_code BETWEEN 500 AND 599)::BIGINT AS server_errors,
  (count(*) FILTER (WHERE status_code BETWEEN 400 AND 599))::DOUBLE / count(*) AS error_share
FROM weblog_requests GROUP BY 1
