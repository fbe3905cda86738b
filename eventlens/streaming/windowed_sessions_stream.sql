WITH session_entries AS (
    SELECT * FROM session_entries WHERE received_ms - timestamp_ms BETWEEN -3600000 AND 21600000
)
SELECT * FROM (${windowed_sessions})
