-- The summary is computed anew from all messages up to each batch and compared with the one before.
WITH messages AS (
    SELECT *, floor(received_ms / 604800000)::BIGINT AS batch
    FROM job_messages WHERE job_id IS NOT NULL
), states AS (
    SELECT job_id, b.batch,
           first(project_id ORDER BY timestamp_ms NULLS LAST, project_id NULLS FIRST)
               FILTER (create_workflow_job_request IS NOT NULL) AS project,
           count(create_workflow_job_request) > 0 AS has_create,
           max({'ms': timestamp_ms, 'status': job_status})
               FILTER (timestamp_ms IS NOT NULL AND job_status IS NOT NULL) AS j,
           max({'ms': timestamp_ms, 'status': workflow_status})
               FILTER (timestamp_ms IS NOT NULL AND workflow_status IS NOT NULL) AS w
    FROM (SELECT DISTINCT batch FROM messages) b JOIN messages m ON m.batch <= b.batch
    GROUP BY job_id, b.batch
), changes AS (
    SELECT * FROM states
    WHERE has_create OR j IS NOT NULL OR w IS NOT NULL
    QUALIFY (project, has_create, j, w)
        IS DISTINCT FROM lag((project, has_create, j, w)) OVER (PARTITION BY job_id ORDER BY batch)
)
SELECT job_id, project AS project_id, has_create, j.status AS job_status, j.ms AS job_status_ms,
       w.status AS workflow_status, w.ms AS workflow_status_ms, batch AS changed_batch
FROM changes
QUALIFY batch = max(batch) OVER (PARTITION BY job_id)
