SELECT window_start_ms, count(*) AS n_points,
       count(*) FILTER (delay_ms BETWEEN -3600000 AND 21600000) AS n_on_time,
       n_on_time / n_points AS on_time_share,
       max(received_ms) - (window_start_ms + 7200000) AS complete_after_ms
FROM (SELECT (floor(timestamp_ms / 3600000)::BIGINT - unnest([0, 1])) * 3600000 AS window_start_ms,
             received_ms, received_ms - timestamp_ms AS delay_ms
      FROM series_points)
GROUP BY window_start_ms
