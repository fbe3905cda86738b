SELECT * EXCLUDE (received_ms), min(received_ms) AS first_received_ms FROM job_messages GROUP BY ALL
