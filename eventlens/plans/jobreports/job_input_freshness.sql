WITH runs AS (
    SELECT r.*, nullif(input_path, '') AS input_path, nullif(output_path, '') AS output_path
    FROM (${job_runs}) r JOIN (${job_request_details}) USING (job_id)
    WHERE start_ms IS NOT NULL
)
SELECT r.job_id, r.input_path, w.job_id AS writer_job_id, w.outcome AS writer_outcome,
       r.start_ms - w.end_ms AS age_ms
FROM runs r LEFT JOIN runs w ON w.output_path = r.input_path AND w.ended AND w.end_ms < r.start_ms
WHERE r.input_path IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.job_id ORDER BY w.end_ms DESC, w.job_id DESC) = 1
