-- Rides in groups of fewer than five riders, for each way to coarsen start time and place.
WITH pos AS (
  SELECT station_id, min(station_latitude) AS lat, min(station_longitude) AS lon FROM gold_stations GROUP BY 1
  HAVING count(*) = count(station_latitude) AND count(*) = count(station_longitude)
     AND count(DISTINCT (station_latitude, station_longitude)) = 1),
r AS (
  SELECT r.user_id, r.rideable_type, r.start_station_id, r.start_s, CAST(p.lat AS DOUBLE) AS lat, CAST(p.lon AS DOUBLE) AS lon
  FROM rides r LEFT JOIN pos p ON r.start_station_id = p.station_id),
t AS (
  SELECT *, 0 AS t, 'minute' AS time_level, start_s // 60 AS bucket FROM r
  UNION ALL SELECT *, 1, 'hour', start_s // 3600 FROM r
  UNION ALL SELECT *, 2, 'day', start_s // 86400 FROM r
  UNION ALL SELECT *, 3, 'month', year(make_timestamp(start_s * 1000000)) * 12 + month(make_timestamp(start_s * 1000000)) FROM r),
l AS (
  SELECT *, 0 AS p, 'station' AS place_level, start_station_id AS place FROM t
  UNION ALL SELECT *, 1, 'hundredth', concat(CAST(floor(lat * 100) AS BIGINT), '/', CAST(floor(lon * 100) AS BIGINT)) FROM t
  UNION ALL SELECT *, 2, 'tenth', concat(CAST(floor(lat * 10) AS BIGINT), '/', CAST(floor(lon * 10) AS BIGINT)) FROM t
  UNION ALL SELECT *, 3, 'none', NULL FROM t),
g AS (
  SELECT t, p, time_level, place_level, count(*) AS n, count(DISTINCT user_id) AS riders
  FROM l GROUP BY t, p, time_level, place_level, bucket, place, rideable_type),
x AS (
  SELECT t, p, time_level, place_level, count(*) AS groups, CAST(coalesce(sum(n) FILTER (riders < 5), 0) AS BIGINT) AS exposed_rides,
         coalesce(sum(n) FILTER (riders < 5), 0) / sum(n) AS exposed_share
  FROM g GROUP BY ALL)
SELECT time_level, place_level, groups, exposed_rides, exposed_share,
       exposed_share <= 0.05 AND row_number() OVER (ORDER BY exposed_share <= 0.05 DESC, groups DESC, t, p) = 1 AS chosen
FROM x
