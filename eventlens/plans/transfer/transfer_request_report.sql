SELECT request_id, input_uri,
       CASE WHEN input_uri NOT LIKE 'ftp://%/%' THEN 'invalid'
            WHEN count(server) = 0 THEN 'no_match' ELSE 'matched' END AS state,
       count(server) AS n_files
FROM transfer_requests LEFT JOIN (${transfer_manifest}) USING (request_id)
GROUP BY request_id, input_uri
