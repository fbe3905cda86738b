WITH job_messages AS MATERIALIZED (${parse_job_logs})
SELECT * FROM (${job_summary})
