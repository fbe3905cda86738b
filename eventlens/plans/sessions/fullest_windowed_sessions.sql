SELECT w.*, count(*) OVER (PARTITION BY session_id) AS n_windows,
       s.start_time_ms < window_start_ms OR s.end_time_ms >= window_start_ms + 48 * 3600000
           AS cut_short
FROM (${windowed_sessions}) w JOIN (${build_sessions}) s USING (session_id)
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY w.end_time_ms - w.start_time_ms DESC, window_start_ms) = 1
