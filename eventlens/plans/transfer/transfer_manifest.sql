WITH patterns AS (
    SELECT *, replace(replace(regexp_escape(regexp_extract(input_uri, '(?s)^ftp://[^/]*(/.*)', 1)),
                              '\*', '[^/]*'), '\?', '[^/]') AS pattern
    FROM transfer_requests
), matches AS (
    SELECT request_id, server, source_path,
           output_dir || if(ends_with(output_dir, '/'), '', '/') || split_part(source_path, '/', -1)
               AS target_path,
           listed_bytes
    FROM patterns JOIN remote_files
        ON starts_with(input_uri, 'ftp://' || server || '/')
            AND regexp_full_match(source_path, pattern)
)
SELECT *, count(DISTINCT (server, source_path)) OVER (PARTITION BY target_path) > 1 AS conflict
FROM matches
