SELECT received_at, source, line FROM agent_lines WHERE body IS NOT NULL
