-- Rides per five-minute duration band and membership.
SELECT CAST(floor(total_trip_time_seconds / 300.0) * 5 AS INTEGER) AS band_minutes, p.is_member,
       CAST(sum(trip_counter) AS BIGINT) AS rides
FROM rides r LEFT JOIN profile p ON r.user_id = p.user_id GROUP BY 1, 2
