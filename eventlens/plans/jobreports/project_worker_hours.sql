WITH plausible AS (
    SELECT * FROM job_messages WHERE abs(timestamp_ms::HUGEINT - received_ms) <= 7 * 86400000
), runs AS (
    WITH job_messages AS (FROM plausible)
    SELECT r.*, CASE WHEN n_workers >= 0 THEN n_workers END AS n_workers
    FROM (${job_runs}) r JOIN (${job_request_details}) USING (job_id)
    WHERE run_ms > 0
), days AS (
    SELECT *, unnest(range(floor(start_ms / 86400000)::BIGINT * 86400000, end_ms, 86400000)) AS day_ms
    FROM runs
), shares AS (
    SELECT *, n_workers * ((least(end_ms, day_ms + 86400000) - greatest(start_ms, day_ms)) / 3600000)
        AS used
    FROM days
)
SELECT project_id, day_ms AS day_start_ms, count(*) AS n_jobs, count(*) - count(used) AS n_unsized,
       coalesce(sum(used), 0) AS worker_hours,
       coalesce(sum(used) FILTER (outcome IN ('FAILED', 'CANCELLED')), 0) AS wasted_hours
FROM shares
GROUP BY ALL
