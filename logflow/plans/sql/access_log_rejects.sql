SELECT topic, "partition", "offset", line, reason FROM weblog_parsed WHERE reason IS NOT NULL
