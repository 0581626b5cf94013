-- Ride measures per age at the ride.
SELECT age_at_ride,
       CAST(sum(trip_counter) AS BIGINT) AS rides, CAST(sum(total_trip_time_seconds) AS BIGINT) AS total_seconds,
       CAST(sum(total_trip_time_seconds) AS DOUBLE) / sum(trip_counter) AS avg_seconds
FROM rides GROUP BY 1
