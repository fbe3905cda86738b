SELECT * FROM (${job_status_events})
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY timestamp_ms DESC, status DESC) = 1
