WITH requested AS (
    SELECT target_path, count(*) AS n, if(count(*) = 1, min(content), NULL) AS content
    FROM (${requested_files}) GROUP BY target_path
)
SELECT target_path,
       CASE WHEN n IS NULL THEN 'stray' WHEN n > 1 THEN 'conflict'
            WHEN content IS NULL THEN 'unreadable'
            WHEN file_bytes IS NULL THEN 'missing' WHEN file_bytes = content THEN 'same'
            WHEN starts_with(hex(content), hex(file_bytes)) THEN 'truncated'
            ELSE 'different' END AS state,
       coalesce(n, 0) AS n_sources, octet_length(content) AS source_bytes,
       octet_length(file_bytes) AS target_bytes
FROM requested FULL JOIN target_files USING (target_path)
