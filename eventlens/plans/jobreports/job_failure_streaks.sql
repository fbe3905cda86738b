WITH runs AS (
    SELECT *, count(*) FILTER (outcome = 'SUCCEEDED')
                  OVER (PARTITION BY project_id, job_name ORDER BY start_ms, job_id) AS successes
    FROM (${job_runs})
    WHERE project_id IS NOT NULL AND job_name IS NOT NULL AND outcome IN ('SUCCEEDED', 'FAILED')
), streaks AS (
    SELECT first(job_id ORDER BY start_ms, job_id) AS first_job_id, project_id, job_name,
           min(start_ms) AS first_start_ms, count(*) AS n_failures, successes + 1 AS successes
    FROM runs WHERE outcome = 'FAILED' GROUP BY ALL
)
SELECT first_job_id, project_id, job_name, first_start_ms, n_failures,
       job_id AS recovered_job_id, end_ms AS recovered_ms
FROM streaks
LEFT JOIN (SELECT * FROM runs WHERE outcome = 'SUCCEEDED') USING (project_id, job_name, successes)
