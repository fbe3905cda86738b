SELECT job_id,
       CASE WHEN json_type(paths, '$.input') = 'VARCHAR'
            THEN nullif(paths ->> 'input', '') END AS source,
       CASE WHEN json_type(paths, '$.output') = 'VARCHAR'
            THEN nullif(paths ->> 'output', '') END AS target
FROM (SELECT job_id, TRY_CAST(request AS JSON) -> '$.job.workflow.environment.options' AS paths
      FROM (${job_creations}))
