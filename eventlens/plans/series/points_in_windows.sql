SELECT (floor(timestamp_ms / 3600000)::BIGINT + unnest([1, 2])) * 3600000 - 1 AS max_timestamp_ms,
       timestamp_ms
FROM series_points
