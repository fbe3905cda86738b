SELECT floor(timestamp_ms / 86400000)::BIGINT * 86400000 AS day_start_ms,
       count(*) AS n_messages, count(DISTINCT job_id) AS n_jobs,
       count(create_workflow_job_request) AS n_creations,
       count(DISTINCT floor(received_ms / 604800000)) AS n_batches
FROM (${parse_job_logs}) JOIN job_log_lines USING (line_id)
WHERE NOT malformed
GROUP BY ALL
