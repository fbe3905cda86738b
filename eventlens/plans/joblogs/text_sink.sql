SELECT floor(received_ms / 86400000)::BIGINT * 86400000 AS day_start_ms, raw_line
FROM job_log_lines
WHERE NOT contains(raw_line, chr(10)) AND NOT contains(raw_line, chr(13))
