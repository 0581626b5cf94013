-- Rides per start station and day, and over that day and the six before.
WITH d AS (SELECT start_station_id AS station_id, start_date AS date, sum(trip_counter) AS n FROM rides
           WHERE start_station_id IS NOT NULL GROUP BY 1, 2)
SELECT station_id, date, CAST(n AS BIGINT) AS rides_day,
       CAST(sum(n) OVER (PARTITION BY station_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
            AS BIGINT) AS rides_7d
FROM d
