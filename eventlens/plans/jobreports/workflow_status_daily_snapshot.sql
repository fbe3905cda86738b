WITH messages AS (
    SELECT *, floor(received_ms / 86400000)::BIGINT * 86400000 AS day FROM job_messages
), known AS (
    SELECT d.day, job_id,
           first(workflow_status ORDER BY timestamp_ms DESC, workflow_status DESC) AS status
    FROM (SELECT DISTINCT day FROM messages) d JOIN messages m ON m.day <= d.day
    WHERE job_id IS NOT NULL AND timestamp_ms IS NOT NULL AND workflow_status IS NOT NULL
    GROUP BY ALL
)
SELECT day AS day_start_ms, status, count(*) AS n_jobs FROM known GROUP BY ALL
