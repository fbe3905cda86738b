SELECT job_id, timestamp_ms,
       (floor(timestamp_ms / 3600000)::BIGINT - k) * 3600000 AS window_start_ms,
       window_start_ms + 7200000 AS window_end_ms
FROM (SELECT *, unnest([0, 1]) AS k FROM job_messages WHERE timestamp_ms IS NOT NULL)
