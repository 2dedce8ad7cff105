WITH active AS (SELECT DISTINCT ip, date_trunc('week', ts)::DATE AS week FROM visitor_requests),
cohorts AS (SELECT ip, min(week) AS cohort FROM active GROUP BY ip),
sizes AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y%m%d') AS cohort_week,
  (date_diff('day', cohort, week) // 7)::INTEGER AS weeks_later,
  count(*)::BIGINT AS clients, count(*) / any_value(n)::DOUBLE AS share
FROM active JOIN cohorts USING (ip) JOIN sizes USING (cohort)
GROUP BY cohort, week
