SELECT session_id, min(timestamp_ms) AS start_time_ms, max(timestamp_ms) AS end_time_ms,
       first(status ORDER BY timestamp_ms DESC, status DESC) AS status
FROM session_entries
GROUP BY session_id
HAVING bool_or(session_start)
