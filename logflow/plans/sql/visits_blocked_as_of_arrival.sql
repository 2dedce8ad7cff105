SELECT arrived_at, value, name, listed_at IS NOT NULL AS blocked, listed_at
FROM (SELECT v.*, (SELECT max(b.listed_at) FROM blocked_names b
                   WHERE b.name = v.name AND b.listed_at <= v.arrived_at) AS listed_at
      FROM visit_flagged v)
