SELECT 'visits-allowed' AS topic, encode(name) AS key, encode(value) AS value
FROM visit_flagged WHERE NOT blocked
