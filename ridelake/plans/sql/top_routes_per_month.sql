-- The five busiest routes of each start month, with ties.
WITH r AS (SELECT CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month,
                  start_station_id, end_station_id, CAST(sum(trip_counter) AS BIGINT) AS rides
           FROM rides WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY rides DESC) AS INTEGER) AS rank FROM r QUALIFY rank <= 5
