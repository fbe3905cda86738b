WITH actions AS (
    SELECT DISTINCT target_path,
           CASE WHEN conflict THEN 'conflict' WHEN content IS NULL THEN 'failed'
                WHEN file_bytes IS NULL THEN 'copied' WHEN file_bytes = content THEN 'kept'
                ELSE 'replaced' END AS action,
           if(conflict, file_bytes, coalesce(content, file_bytes)) AS afterwards
    FROM (${planned_copies})
    LEFT JOIN (SELECT ${resolved_target} AS file, file_bytes FROM target_files) USING (file)
)
SELECT target_path, action, octet_length(afterwards) AS final_bytes, sha256(afterwards) AS sha256
FROM actions
