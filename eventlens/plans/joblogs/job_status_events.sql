SELECT job_id, timestamp_ms, job_status AS status
FROM job_messages
WHERE job_id IS NOT NULL AND timestamp_ms IS NOT NULL AND job_status IS NOT NULL
