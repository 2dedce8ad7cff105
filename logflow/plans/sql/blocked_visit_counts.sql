SELECT name, count(*)::BIGINT AS dropped, min(arrived_at) AS first_arrival,
  max(arrived_at) AS last_arrival
FROM visit_flagged WHERE blocked GROUP BY name
