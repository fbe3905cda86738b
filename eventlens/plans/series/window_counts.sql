WITH minutes AS (
    SELECT floor(timestamp_ms / 60000)::BIGINT AS minute_no, count(*) AS n,
           min(timestamp_ms) AS low, max(timestamp_ms) AS high
    FROM series_points GROUP BY ALL
), shapes AS (
    SELECT *, unnest([60, 2880, 100, 10, 1440]) AS duration_min,
           unnest([60, 60, 45, 60, 1]) AS period_min
    FROM minutes
), placed AS (
    SELECT *, unnest(generate_series(floor((minute_no - duration_min) / period_min)::BIGINT + 1,
                                     floor(minute_no / period_min)::BIGINT)) AS k
    FROM shapes
)
SELECT duration_min, period_min, k * period_min * 60000 AS window_start_ms,
       sum(n)::BIGINT AS n_points, min(low) AS first_ms, max(high) AS last_ms
FROM placed
GROUP BY ALL
