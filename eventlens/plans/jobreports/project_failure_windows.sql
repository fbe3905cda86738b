SELECT project_id, (floor(end_ms / 3600000)::BIGINT - k) * 3600000 AS window_start_ms,
       count(*) AS n_ended, count(*) FILTER (outcome = 'FAILED') AS n_failed,
       n_failed / n_ended AS failure_rate
FROM (SELECT *, unnest(range(48)) AS k FROM (${job_runs}) WHERE ended)
GROUP BY project_id, window_start_ms
