SELECT job_id, project_id, timestamp_ms, create_workflow_job_request AS request
FROM job_messages
WHERE job_id IS NOT NULL AND create_workflow_job_request IS NOT NULL
