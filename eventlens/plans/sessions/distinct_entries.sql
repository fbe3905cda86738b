SELECT DISTINCT session_id, status, session_start, timestamp_ms FROM session_entries
