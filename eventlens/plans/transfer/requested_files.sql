SELECT DISTINCT server, source_path, target_path, conflict, modified_ms, file_bytes AS content
FROM (${transfer_manifest}) JOIN remote_files USING (server, source_path)
