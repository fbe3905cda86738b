WITH punctual AS (
    SELECT DISTINCT * EXCLUDE (received_ms) FROM job_messages
    WHERE received_ms - timestamp_ms BETWEEN -3600000 AND 21600000 AND job_id <> ''
)
SELECT DISTINCT job_id, c.project_id, c.timestamp_ms AS created_ms, e.workflow_status AS outcome,
       e.timestamp_ms AS ended_ms, ended_ms - created_ms AS run_ms
FROM punctual c JOIN punctual e USING (job_id)
WHERE c.create_workflow_job_request IS NOT NULL AND outcome IN ('SUCCEEDED', 'FAILED', 'CANCELLED')
  AND run_ms BETWEEN 0 AND 7 * 86400000
