WITH series_points AS (
    SELECT * FROM series_points WHERE received_ms - timestamp_ms BETWEEN -3600000 AND 21600000
)
SELECT * FROM (${window_points})
