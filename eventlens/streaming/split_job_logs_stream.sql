WITH lines AS MATERIALIZED (${parse_job_logs}),
timed AS (SELECT * FROM lines WHERE job_id IS NOT NULL AND timestamp_ms IS NOT NULL)
SELECT line_id, 'creation' AS branch, job_id, project_id, timestamp_ms, NULL AS status
FROM lines WHERE job_id IS NOT NULL AND has_request
UNION ALL
SELECT line_id, 'job_status', job_id, NULL, timestamp_ms, job_status
FROM timed WHERE job_status IS NOT NULL
UNION ALL
SELECT line_id, 'workflow_status', job_id, NULL, timestamp_ms, workflow_status
FROM timed WHERE workflow_status IS NOT NULL
UNION ALL
SELECT line_id, 'quarantine', NULL, NULL, NULL, NULL FROM lines WHERE malformed
