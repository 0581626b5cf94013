-- Straight-line distance and speed per bike type and membership, between positioned stations.
WITH pos AS (
  SELECT station_id, min(station_latitude) AS lat, min(station_longitude) AS lon FROM gold_stations GROUP BY 1
  HAVING count(*) = count(station_latitude) AND count(*) = count(station_longitude)
     AND count(DISTINCT (station_latitude, station_longitude)) = 1),
r AS (
  SELECT r.rideable_type, p.is_member, r.trip_counter, r.total_trip_time_seconds,
         2 * 6371.0 * asin(sqrt(least(1.0,
            pow(sin(radians(CAST(e.lat AS DOUBLE) - CAST(s.lat AS DOUBLE)) / 2), 2)
            + cos(radians(CAST(s.lat AS DOUBLE))) * cos(radians(CAST(e.lat AS DOUBLE)))
              * pow(sin(radians(CAST(e.lon AS DOUBLE) - CAST(s.lon AS DOUBLE)) / 2), 2)))) AS km
  FROM rides r JOIN pos s ON r.start_station_id = s.station_id JOIN pos e ON r.end_station_id = e.station_id
  LEFT JOIN profile p ON r.user_id = p.user_id
  WHERE r.total_trip_time_seconds > 0 AND r.start_station_id <> r.end_station_id)
SELECT rideable_type, is_member, CAST(sum(trip_counter) AS BIGINT) AS rides, sum(km) AS total_km,
       sum(km) / (sum(total_trip_time_seconds) / 3600.0) AS avg_kmh
FROM r GROUP BY 1, 2
