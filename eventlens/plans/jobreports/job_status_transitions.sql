SELECT status AS from_status, to_status, count(*) AS n_transitions,
       count(DISTINCT job_id) AS n_jobs,
       quantile_disc(valid_to_ms - valid_from_ms, 0.5) AS median_stay_ms,
       max(valid_to_ms - valid_from_ms) AS max_stay_ms
FROM (SELECT *, lead(status) OVER (PARTITION BY job_id ORDER BY spell_no) AS to_status
      FROM (${job_status_history}))
WHERE to_status IS NOT NULL
GROUP BY ALL
