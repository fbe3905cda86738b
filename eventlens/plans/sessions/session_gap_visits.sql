WITH pauses AS (
    SELECT *,
           timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY session_id ORDER BY timestamp_ms)
               AS pause
    FROM (${distinct_entries})
), visits AS (
    SELECT *,
           count(*) FILTER (pause > 1800000) OVER (PARTITION BY session_id ORDER BY timestamp_ms)
               AS visit
    FROM pauses
)
SELECT session_id, min(timestamp_ms) AS start_time_ms, max(timestamp_ms) AS end_time_ms,
       count(*) AS n_entries, bool_or(session_start) AS has_start,
       first(status ORDER BY timestamp_ms DESC, status DESC) AS status
FROM visits
GROUP BY session_id, visit
