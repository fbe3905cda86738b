SELECT server, source_path, target_path,
       CASE WHEN conflict THEN 'conflict' WHEN content IS NULL THEN 'failed'
            ELSE 'copied' END AS status,
       CASE WHEN NOT conflict THEN octet_length(content) END AS copied_bytes,
       CASE WHEN NOT conflict THEN sha256(content) END AS sha256
FROM (${planned_copies})
