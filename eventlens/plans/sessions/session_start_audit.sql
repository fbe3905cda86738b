WITH ids AS (
    SELECT session_id, count(*) AS n_entries,
           count(DISTINCT timestamp_ms) FILTER (session_start) AS n_starts,
           min(timestamp_ms) AS first_ms, min(timestamp_ms) FILTER (session_start) AS first_start_ms
    FROM (${distinct_entries}) GROUP BY session_id
)
SELECT session_id,
       CASE WHEN n_starts = 0 THEN 'no_start' WHEN n_starts > 1 THEN 'several_starts'
            WHEN first_start_ms > first_ms THEN 'late_start' END AS problem,
       n_entries, n_starts, first_ms, first_start_ms
FROM ids
WHERE problem IS NOT NULL
