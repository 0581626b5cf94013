-- Ride measures per (year, month) of the start date and membership.
SELECT CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month, p.is_member,
       CAST(sum(trip_counter) AS BIGINT) AS rides, CAST(sum(total_trip_time_seconds) AS BIGINT) AS total_seconds,
       CAST(sum(total_trip_time_seconds) AS DOUBLE) / sum(trip_counter) AS avg_seconds
FROM rides r LEFT JOIN profile p ON r.user_id = p.user_id GROUP BY 1, 2, 3
