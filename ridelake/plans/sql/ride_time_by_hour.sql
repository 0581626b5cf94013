-- Ride measures per hour of the start time.
SELECT CAST(start_at_time_id // 3600 AS INTEGER) AS hour,
       CAST(sum(trip_counter) AS BIGINT) AS rides, CAST(sum(total_trip_time_seconds) AS BIGINT) AS total_seconds,
       CAST(sum(total_trip_time_seconds) AS DOUBLE) / sum(trip_counter) AS avg_seconds
FROM rides GROUP BY 1
