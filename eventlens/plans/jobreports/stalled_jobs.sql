WITH heard AS (
    SELECT job_id, max(received_ms) AS last_heard_ms,
           (SELECT max(received_ms) FROM job_messages) - max(received_ms) AS silent_ms
    FROM job_messages WHERE job_id IS NOT NULL GROUP BY job_id
)
SELECT job_id, project_id, workflow_status, last_heard_ms, silent_ms
FROM heard LEFT JOIN (${job_summary}) USING (job_id)
WHERE silent_ms > 86400000 AND (workflow_status IN ('SUCCEEDED', 'FAILED', 'CANCELLED')) IS NOT TRUE
