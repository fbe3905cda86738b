WITH begun AS (
    SELECT session_id, min(timestamp_ms) AS begin_ms
    FROM session_entries WHERE session_start GROUP BY ALL
), counted AS (
    SELECT * FROM session_entries JOIN begun USING (session_id)
    WHERE timestamp_ms >= begin_ms AND timestamp_ms < begin_ms + 48 * 3600000
), editing AS (
    SELECT session_id, min(timestamp_ms) AS editing_ms
    FROM counted WHERE status = 'editing' GROUP BY ALL
), submitted AS (
    SELECT session_id, min(timestamp_ms) AS submitted_ms
    FROM counted JOIN editing USING (session_id)
    WHERE status = 'submitted' AND timestamp_ms > editing_ms GROUP BY ALL
), done AS (
    SELECT session_id, min(timestamp_ms) AS done_ms FROM counted JOIN submitted USING (session_id)
    WHERE status = 'done' AND timestamp_ms > submitted_ms GROUP BY ALL
)
SELECT floor(begin_ms / 86400000)::BIGINT * 86400000 AS day_start_ms, count(*) AS n_started,
       count(editing_ms) AS n_editing, count(submitted_ms) AS n_submitted, count(done_ms) AS n_done
FROM begun
LEFT JOIN editing USING (session_id) LEFT JOIN submitted USING (session_id)
LEFT JOIN done USING (session_id)
GROUP BY ALL
