SELECT max_timestamp_ms, row_number() OVER (ORDER BY max_timestamp_ms) AS line_no,
       '[' || strftime(epoch_ms(max_timestamp_ms - 7200000), '%Y-%m-%dT%H:%M:%S.%gZ')
       || ', ' || strftime(epoch_ms(max_timestamp_ms), '%Y-%m-%dT%H:%M:%S.%gZ') || '): '
       || string_agg(strftime(epoch_ms(timestamp_ms), '%Y-%m-%dT%H:%M:%S.%gZ'), ','
                     ORDER BY timestamp_ms) AS report_line
FROM (${points_in_windows})
GROUP BY max_timestamp_ms
