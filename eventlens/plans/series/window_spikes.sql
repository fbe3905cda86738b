WITH hours AS (
    SELECT floor(timestamp_ms / 3600000)::BIGINT AS hour_no, count(*) AS n_points
    FROM series_points GROUP BY ALL
), compared AS (
    SELECT *,
           sum(n_points) OVER (ORDER BY hour_no RANGE BETWEEN 48 PRECEDING AND 1 PRECEDING)
               AS n_before
    FROM hours
)
SELECT hour_no * 3600000 AS hour_start_ms, n_points, n_before / 48 AS baseline,
       n_points / baseline AS ratio
FROM compared
WHERE n_points * 48 > 4 * n_before
