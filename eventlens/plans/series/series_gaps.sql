SELECT lag(timestamp_ms) OVER (ORDER BY timestamp_ms) AS gap_start_ms, timestamp_ms AS gap_end_ms,
       gap_end_ms - gap_start_ms AS gap_ms
FROM series_points
QUALIFY gap_ms > 1800000
