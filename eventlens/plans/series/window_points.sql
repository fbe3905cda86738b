SELECT max_timestamp_ms, count(*) AS n_points,
       string_agg(timestamp_ms, ',' ORDER BY timestamp_ms) AS timestamps_ms
FROM (${points_in_windows})
GROUP BY ALL
ORDER BY max_timestamp_ms
