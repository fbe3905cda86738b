SELECT left_value, -1 AS right_value
FROM mixed_records WHERE record_type = 'sample.Left' AND left_value IS NOT NULL
UNION ALL
SELECT -1, right_value
FROM mixed_records WHERE record_type = 'sample.Right' AND right_value IS NOT NULL
