SELECT job_id AS key, * FROM job_messages WHERE job_id IS NOT NULL
