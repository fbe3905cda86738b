SELECT (floor(timestamp_ms / 3600000)::BIGINT - k) * 3600000 AS window_start_ms,
       count(*) AS n_entries, count(DISTINCT session_id) AS n_sessions
FROM (SELECT *, unnest(range(48)) AS k FROM session_entries)
GROUP BY window_start_ms
