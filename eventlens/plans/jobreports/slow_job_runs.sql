SELECT job_id, project_id, job_name, run_ms,
       quantile_disc(run_ms, 0.5) OVER recurring AS median_run_ms, count(*) OVER recurring AS n_runs
FROM (${job_runs})
WHERE project_id IS NOT NULL AND job_name IS NOT NULL AND outcome = 'SUCCEEDED' AND run_ms > 0
WINDOW recurring AS (PARTITION BY project_id, job_name)
QUALIFY n_runs >= 5 AND run_ms > 3 * median_run_ms
