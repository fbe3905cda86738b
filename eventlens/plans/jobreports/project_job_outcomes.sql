SELECT project_id, count(*) AS n_jobs,
       count(*) FILTER (outcome = 'SUCCEEDED') AS n_succeeded,
       count(*) FILTER (outcome = 'FAILED') AS n_failed,
       count(*) FILTER (outcome = 'CANCELLED') AS n_cancelled,
       count(*) FILTER (NOT ended) AS n_open,
       n_failed / nullif(n_succeeded + n_failed + n_cancelled, 0) AS failure_rate,
       quantile_disc(run_ms, 0.5) FILTER (ended AND run_ms >= 0) AS median_run_ms
FROM (${job_runs})
WHERE start_ms IS NOT NULL
GROUP BY project_id
