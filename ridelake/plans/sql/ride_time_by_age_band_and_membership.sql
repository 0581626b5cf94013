-- Ride measures per ten-year age band and membership, with every subtotal.
WITH k AS (
  SELECT CAST(floor(age_at_ride / 10.0) * 10 AS INTEGER) AS age_band, p.is_member, trip_counter, total_trip_time_seconds
  FROM rides r LEFT JOIN profile p ON r.user_id = p.user_id)
SELECT CAST(grouping(age_band, is_member) AS INTEGER) AS level, age_band, is_member,
       CAST(sum(trip_counter) AS BIGINT) AS rides, CAST(sum(total_trip_time_seconds) AS BIGINT) AS total_seconds,
       CAST(sum(total_trip_time_seconds) AS DOUBLE) / sum(trip_counter) AS avg_seconds
FROM k GROUP BY CUBE (age_band, is_member)
