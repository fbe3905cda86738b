WITH changes AS (
    SELECT *
    FROM (SELECT job_id, timestamp_ms, max(status) AS status
          FROM (${job_status_events}) GROUP BY ALL)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY job_id ORDER BY timestamp_ms)
)
SELECT job_id, row_number() OVER job AS spell_no, status,
       timestamp_ms AS valid_from_ms, lead(timestamp_ms) OVER job AS valid_to_ms
FROM changes
WINDOW job AS (PARTITION BY job_id ORDER BY timestamp_ms)
