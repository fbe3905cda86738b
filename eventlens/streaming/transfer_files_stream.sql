SELECT target_path, server, source_path, octet_length(content) AS copied_bytes,
       sha256(content) AS sha256
FROM (${requested_files})
WHERE content IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY target_path
    ORDER BY modified_ms DESC NULLS LAST, server DESC, source_path DESC) = 1
