SELECT w.job_id, w.timestamp_ms, w.status AS workflow_status,
       j.status AS job_status, j.timestamp_ms AS job_status_ms
FROM (SELECT DISTINCT * FROM (${workflow_status_events})) w
ASOF LEFT JOIN (SELECT job_id, timestamp_ms, max(status) AS status
                FROM (${job_status_events}) GROUP BY ALL) j
    ON w.job_id = j.job_id AND w.timestamp_ms >= j.timestamp_ms
