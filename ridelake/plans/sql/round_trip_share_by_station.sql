-- Rides per start station and the share returning to it.
SELECT start_station_id AS station_id, CAST(sum(trip_counter) AS BIGINT) AS rides,
       CAST(sum(CASE WHEN end_station_id = start_station_id THEN trip_counter ELSE 0 END) AS BIGINT) AS round_trips,
       CAST(sum(CASE WHEN end_station_id = start_station_id THEN trip_counter ELSE 0 END) AS DOUBLE) / sum(trip_counter)
         AS round_trip_share
FROM rides WHERE start_station_id IS NOT NULL GROUP BY 1
