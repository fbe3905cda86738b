SELECT job_id, project_id, NULL::VARCHAR AS job_name, request IS NOT NULL AS has_create,
       j.status AS job_status, j.timestamp_ms AS job_status_ms,
       w.status AS workflow_status, w.timestamp_ms AS workflow_status_ms
FROM (${earliest_creations}) c
FULL JOIN (${latest_job_status}) j USING (job_id)
FULL JOIN (${latest_workflow_status}) w USING (job_id)
