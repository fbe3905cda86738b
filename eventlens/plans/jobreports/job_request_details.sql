WITH jobs AS (
    SELECT job_id, project_id, TRY_CAST(request AS JSON) -> '$.job' AS job
    FROM (${earliest_creations})
)
SELECT job_id, project_id,
       job ->> '$.name' AS job_name,
       len(TRY_CAST(job -> '$.workflow.runnable_workflow.steps' AS JSON[])) AS n_steps,
       (job ->> '$.workflow.environment.streaming')::BOOLEAN AS streaming,
       job ->> '$.workflow.environment.user_agent.version' AS sdk_version,
       job ->> '$.workflow.environment.options.input' AS input_path,
       job ->> '$.workflow.environment.options.output' AS output_path,
       list_sum((job ->> '$.workflow.environment.worker_pools[*].num_workers')::BIGINT[])::BIGINT
           AS n_workers
FROM jobs
