SELECT *, epoch_ms(timestamp_ms) AS event_time FROM series_points
