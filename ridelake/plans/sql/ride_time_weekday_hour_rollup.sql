-- Ride measures per (weekday, hour), per weekday and overall.
WITH k AS (
  SELECT CASE WHEN start_date BETWEEN DATE '2000-01-01' AND DATE '2050-12-31'
              THEN CAST(dayofweek(start_date) + 1 AS VARCHAR) END AS day_of_week,
         CAST(start_at_time_id // 3600 AS INTEGER) AS hour, trip_counter, total_trip_time_seconds
  FROM rides)
SELECT CAST(CASE grouping(day_of_week, hour) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       day_of_week, hour,
       CAST(sum(trip_counter) AS BIGINT) AS rides, CAST(sum(total_trip_time_seconds) AS BIGINT) AS total_seconds,
       CAST(sum(total_trip_time_seconds) AS DOUBLE) / sum(trip_counter) AS avg_seconds
FROM k GROUP BY ROLLUP (day_of_week, hour)
