WITH settings AS (
    SELECT r.*, unnest(['sdk_version', 'streaming', 'n_steps', 'n_workers']) AS setting,
           unnest([sdk_version, streaming::VARCHAR, n_steps::VARCHAR, n_workers::VARCHAR])
               AS new_value
    FROM (${job_runs}) r JOIN (${job_request_details}) USING (job_id)
    WHERE r.project_id IS NOT NULL AND r.job_name IS NOT NULL
)
SELECT job_id, project_id, job_name, setting, lag(new_value) OVER runs AS old_value, new_value,
       lag(outcome) OVER runs AS previous_outcome, outcome
FROM settings
WINDOW runs AS (PARTITION BY project_id, job_name, setting ORDER BY start_ms, job_id)
QUALIFY row_number() OVER runs > 1 AND old_value IS DISTINCT FROM new_value
