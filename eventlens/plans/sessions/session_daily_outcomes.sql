SELECT day_start_ms, status, count(*) AS n_sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY day_start_ms) AS day_share,
       quantile_disc(end_time_ms - start_time_ms, 0.5) AS median_length_ms,
       max(end_time_ms - start_time_ms) AS max_length_ms
FROM (SELECT *, floor(start_time_ms / 86400000)::BIGINT * 86400000 AS day_start_ms
      FROM (${build_sessions}))
GROUP BY day_start_ms, status
