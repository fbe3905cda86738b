SELECT session_id, status, i // 250 AS page_no, count(*) AS n_values,
       string_agg(timestamp_ms, ',' ORDER BY i) AS timestamps_ms
FROM (SELECT *, row_number() OVER (PARTITION BY session_id, status ORDER BY timestamp_ms) - 1 AS i
      FROM session_entries)
GROUP BY ALL
