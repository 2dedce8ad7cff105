SELECT arrived_at, value, name, blocked FROM visit_flagged
