WITH lines AS (
    SELECT received_ms, timestamp_ms,
           CASE WHEN malformed THEN 'malformed'
                WHEN job_id IS NULL THEN 'no job'
                WHEN has_request THEN 'used'
                WHEN coalesce(job_status, workflow_status) IS NULL THEN 'no content'
                WHEN timestamp_ms IS NULL THEN 'untimed'
                ELSE 'used' END AS class,
           raw_line IS NOT NULL AND line_id > min(line_id) OVER (PARTITION BY raw_line) AS repeats
    FROM (${parse_job_logs}) JOIN job_log_lines USING (line_id)
)
SELECT floor(received_ms / 86400000)::BIGINT * 86400000 AS day_start_ms, count(*) AS n_lines,
       count(*) FILTER (class = 'malformed') AS n_malformed,
       count(*) FILTER (class = 'no job') AS n_no_job,
       count(*) FILTER (class = 'used') AS n_used,
       count(*) FILTER (class = 'untimed') AS n_untimed,
       count(*) FILTER (class = 'no content') AS n_no_content,
       count(*) FILTER (received_ms::HUGEINT - timestamp_ms > 3600000) AS n_late,
       count(*) FILTER (repeats) AS n_repeats
FROM lines
GROUP BY ALL
