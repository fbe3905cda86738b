SELECT 'creation' AS branch, job_id, project_id, timestamp_ms, NULL AS status
FROM (${job_creations})
UNION ALL
SELECT 'job_status', job_id, NULL, timestamp_ms, status FROM (${job_status_events})
UNION ALL
SELECT 'workflow_status', job_id, NULL, timestamp_ms, status FROM (${workflow_status_events})
