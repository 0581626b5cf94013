-- Ride measures per end station, named by its smallest station name.
SELECT r.end_station_id, n.station_name,
       CAST(sum(trip_counter) AS BIGINT) AS rides, CAST(sum(total_trip_time_seconds) AS BIGINT) AS total_seconds,
       CAST(sum(total_trip_time_seconds) AS DOUBLE) / sum(trip_counter) AS avg_seconds
FROM rides r LEFT JOIN station_names n ON r.end_station_id = n.station_id
GROUP BY r.end_station_id, n.station_name
