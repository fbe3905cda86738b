WITH signs AS (
    SELECT job_id, received_ms,
           count(*) FILTER (workflow_status IN ('SUCCEEDED', 'FAILED', 'CANCELLED')) AS n_ends
    FROM job_messages WHERE job_id IS NOT NULL GROUP BY ALL
), silences AS (
    SELECT job_id, received_ms AS silent_since_ms, received_ms + 3600000 AS alert_ms
    FROM signs
    WINDOW job AS (PARTITION BY job_id ORDER BY received_ms)
    QUALIFY sum(n_ends) OVER job = 0
        AND alert_ms < coalesce(lead(received_ms) OVER job,
                                (SELECT max(received_ms) FROM job_messages))
)
SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY silent_since_ms) AS alert_no FROM silences
