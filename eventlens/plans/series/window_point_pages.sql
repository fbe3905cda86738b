SELECT max_timestamp_ms, i // 250 AS page_no, count(*) AS n_points,
       string_agg(timestamp_ms, ',' ORDER BY i) AS timestamps_ms
FROM (SELECT *, row_number() OVER (PARTITION BY max_timestamp_ms ORDER BY timestamp_ms) - 1 AS i
      FROM (${points_in_windows}))
GROUP BY ALL
