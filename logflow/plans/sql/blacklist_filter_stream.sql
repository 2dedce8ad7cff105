SELECT arrived_at, value FROM visit_flagged WHERE NOT blocked
