SELECT * FROM (${job_creations})
QUALIFY row_number() OVER (
    PARTITION BY job_id ORDER BY timestamp_ms NULLS LAST, project_id NULLS FIRST, request) = 1
