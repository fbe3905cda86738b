SELECT project_id, * EXCLUDE (project_id, has_create) FROM (${job_summary})
