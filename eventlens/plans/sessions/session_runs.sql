WITH starts AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY start_time_ms) AS run_no
    FROM (SELECT DISTINCT session_id, timestamp_ms AS start_time_ms
          FROM session_entries WHERE session_start)
)
SELECT e.session_id, run_no, start_time_ms, max(timestamp_ms) AS end_time_ms,
       first(status ORDER BY timestamp_ms DESC, status DESC) AS status, count(*) AS n_entries
FROM (${distinct_entries}) e ASOF JOIN starts s
    ON e.session_id = s.session_id AND timestamp_ms >= start_time_ms
GROUP BY ALL
