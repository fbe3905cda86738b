SELECT session_id, (floor(timestamp_ms / 3600000)::BIGINT - k) * 3600000 AS window_start_ms,
       min(timestamp_ms) AS start_time_ms, max(timestamp_ms) AS end_time_ms,
       first(status ORDER BY timestamp_ms DESC, status DESC) AS status
FROM (SELECT *, unnest(range(48)) AS k FROM session_entries)
GROUP BY session_id, window_start_ms
HAVING bool_or(session_start)
