-- Ride measures per ordered (start, end) station pair.
SELECT r.start_station_id, r.end_station_id, s.station_name AS start_name, e.station_name AS end_name,
       CAST(sum(trip_counter) AS BIGINT) AS rides, CAST(sum(total_trip_time_seconds) AS BIGINT) AS total_seconds,
       CAST(sum(total_trip_time_seconds) AS DOUBLE) / sum(trip_counter) AS avg_seconds
FROM rides r LEFT JOIN station_names s ON r.start_station_id = s.station_id
             LEFT JOIN station_names e ON r.end_station_id = e.station_id
GROUP BY 1, 2, 3, 4
