SELECT server, source_path, target_path, file,
       count(DISTINCT (server, source_path)) OVER (PARTITION BY file) > 1 AS conflict,
       CASE WHEN NOT starts_with(file, '/../') THEN content END AS content
FROM (SELECT *, ${resolved_target} AS file FROM (${requested_files}))
