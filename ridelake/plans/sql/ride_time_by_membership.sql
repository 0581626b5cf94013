-- Ride measures per user membership (true if any rider row says true).
SELECT p.is_member,
       CAST(sum(trip_counter) AS BIGINT) AS rides, CAST(sum(total_trip_time_seconds) AS BIGINT) AS total_seconds,
       CAST(sum(total_trip_time_seconds) AS DOUBLE) / sum(trip_counter) AS avg_seconds
FROM rides r LEFT JOIN profile p ON r.user_id = p.user_id GROUP BY 1
