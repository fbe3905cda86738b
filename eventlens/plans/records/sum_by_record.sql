SELECT record_type, left_value, right_value, count(*) AS copies,
       sum(left_value)::BIGINT AS left_sum, sum(right_value)::BIGINT AS right_sum
FROM mixed_records
GROUP BY ALL
