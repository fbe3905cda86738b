WITH elements AS (
    SELECT job_id, branch, concat(timestamp_ms, ':', project_id, status) AS element,
           row_number() OVER (PARTITION BY job_id, branch
                              ORDER BY timestamp_ms NULLS FIRST, project_id NULLS FIRST,
                              status) - 1 AS i
    FROM (${split_job_logs})
)
SELECT job_id, i // 250 AS page_no,
       count(*) FILTER (branch = 'creation') AS n_creations,
       count(*) FILTER (branch = 'job_status') AS n_job_statuses,
       count(*) FILTER (branch = 'workflow_status') AS n_workflow_statuses,
       concat(string_agg(element, ',' ORDER BY i) FILTER (branch = 'creation')) AS creations,
       concat(string_agg(element, ',' ORDER BY i) FILTER (branch = 'job_status')) AS job_statuses,
       concat(string_agg(element, ',' ORDER BY i) FILTER (branch = 'workflow_status'))
           AS workflow_statuses
FROM elements
GROUP BY ALL
