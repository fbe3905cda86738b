WITH aged AS (
    SELECT *, received_ms < max(received_ms) OVER () - 30 * 86400000::BIGINT AS is_old,
           row_number() OVER (
               ORDER BY received_ms, project_id NULLS FIRST, job_name NULLS FIRST,
                        job_status NULLS FIRST, timestamp_ms NULLS FIRST,
                        workflow_status NULLS FIRST, create_workflow_job_request NULLS FIRST
           ) AS precedence
    FROM job_messages
), deciding AS (
    SELECT unnest([
        first(precedence ORDER BY timestamp_ms NULLS LAST, project_id NULLS FIRST, precedence)
            FILTER (create_workflow_job_request IS NOT NULL),
        first(precedence ORDER BY timestamp_ms DESC, job_status DESC, precedence)
            FILTER (timestamp_ms IS NOT NULL AND job_status IS NOT NULL),
        first(precedence ORDER BY timestamp_ms DESC, workflow_status DESC, precedence)
            FILTER (timestamp_ms IS NOT NULL AND workflow_status IS NOT NULL)
    ])
    FROM aged WHERE job_id IS NOT NULL GROUP BY job_id
)
SELECT * EXCLUDE (is_old, precedence) FROM aged WHERE NOT is_old OR precedence IN (FROM deciding)
