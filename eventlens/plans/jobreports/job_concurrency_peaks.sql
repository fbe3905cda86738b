WITH runs AS (SELECT * FROM (${job_runs}) WHERE run_ms > 0),
levels AS (
    SELECT project_id, at_ms, count(*) OVER (PARTITION BY project_id) // 2 AS n_jobs,
           sum(change) OVER (PARTITION BY project_id ORDER BY at_ms)::BIGINT AS running
    FROM (SELECT project_id, start_ms AS at_ms, 1 AS change FROM runs
          UNION ALL SELECT project_id, end_ms, -1 FROM runs)
)
SELECT project_id, n_jobs, running AS peak_jobs, at_ms AS peak_at_ms
FROM levels
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY running DESC, at_ms) = 1
