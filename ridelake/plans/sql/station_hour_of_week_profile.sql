-- Departures per station, weekday and hour, and their average per week of the ride period.
WITH r AS (SELECT * FROM rides WHERE start_station_id IS NOT NULL),
w AS (SELECT CAST(max(start_date) - min(start_date) + 1 AS DOUBLE) / 7 AS weeks FROM r)
SELECT start_station_id AS station_id, CAST(dayofweek(start_date) + 1 AS VARCHAR) AS day_of_week,
       CAST(start_at_time_id // 3600 AS INTEGER) AS hour, CAST(sum(trip_counter) AS BIGINT) AS departures,
       sum(trip_counter) / any_value(w.weeks) AS avg_departures
FROM r, w GROUP BY 1, 2, 3
