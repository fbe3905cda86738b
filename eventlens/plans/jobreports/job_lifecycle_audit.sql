WITH events AS (SELECT * FROM (${split_job_logs}) WHERE branch <> 'creation'),
created AS (
    SELECT job_id, count(DISTINCT project_id) AS n_projects, min(timestamp_ms) AS created_ms
    FROM (${job_creations}) GROUP BY job_id
), spans AS (
    SELECT job_id, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms,
           min(timestamp_ms) FILTER (
               branch = 'workflow_status' AND status IN ('SUCCEEDED', 'FAILED', 'CANCELLED'))
                   AS ended_ms
    FROM events GROUP BY job_id
), tied AS (
    SELECT job_id
    FROM (SELECT * FROM events
          QUALIFY timestamp_ms = max(timestamp_ms) OVER (PARTITION BY job_id, branch))
    GROUP BY job_id, branch HAVING count(DISTINCT status) > 1
), flags AS (
    SELECT job_id, n_projects IS NULL AS no_creation, (n_projects > 1) IS TRUE AS several_projects,
           (first_ms < created_ms) IS TRUE AS event_before_creation,
           job_id IN (SELECT job_id FROM tied) AS tied_latest,
           (last_ms > ended_ms) IS TRUE AS event_after_end
    FROM (SELECT DISTINCT job_id FROM job_messages WHERE job_id IS NOT NULL)
    LEFT JOIN created USING (job_id) LEFT JOIN spans USING (job_id)
)
SELECT * FROM flags
WHERE no_creation OR several_projects OR event_before_creation OR tied_latest OR event_after_end
