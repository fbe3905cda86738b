SELECT job_id, project_id, c.timestamp_ms AS start_ms, status AS outcome, w.timestamp_ms AS end_ms,
       w.timestamp_ms - c.timestamp_ms AS run_ms,
       coalesce(status IN ('SUCCEEDED', 'FAILED', 'CANCELLED'), false) AS ended,
       CASE WHEN json_type(TRY_CAST(request AS JSON), '$.job.name') = 'VARCHAR'
            THEN TRY_CAST(request AS JSON) ->> '$.job.name' END AS job_name
FROM (SELECT * FROM (${earliest_creations}) WHERE timestamp_ms IS NOT NULL) c
FULL JOIN (${latest_workflow_status}) w USING (job_id)
