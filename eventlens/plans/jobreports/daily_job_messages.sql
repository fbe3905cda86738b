SELECT day_start_ms, job_id,
       sum(n_messages) OVER (PARTITION BY day_start_ms)::BIGINT AS day_messages,
       n_messages
FROM (SELECT floor(received_ms / 86400000)::BIGINT * 86400000 AS day_start_ms, job_id,
             count(*) AS n_messages
      FROM job_messages WHERE job_id IS NOT NULL GROUP BY ALL)
