SELECT * EXCLUDE (job_name) FROM (${job_summary})
