-- Ride measures per weekday digit of the start date (1 Sunday .. 7 Saturday), NULL outside the calendar.
SELECT CASE WHEN start_date BETWEEN DATE '2000-01-01' AND DATE '2050-12-31'
            THEN CAST(dayofweek(start_date) + 1 AS VARCHAR) END AS day_of_week,
       CAST(sum(trip_counter) AS BIGINT) AS rides, CAST(sum(total_trip_time_seconds) AS BIGINT) AS total_seconds,
       CAST(sum(total_trip_time_seconds) AS DOUBLE) / sum(trip_counter) AS avg_seconds
FROM rides GROUP BY 1
