-- Departures, arrivals and net change per station and day.
WITH d AS (SELECT start_station_id AS station_id, start_date AS date, count(*) AS n FROM rides
           WHERE start_station_id IS NOT NULL GROUP BY 1, 2),
a AS (SELECT end_station_id AS station_id, end_date AS date, count(*) AS n FROM rides
      WHERE end_station_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(d.station_id, a.station_id) AS station_id, coalesce(d.date, a.date) AS date,
       CAST(coalesce(d.n, 0) AS BIGINT) AS departures, CAST(coalesce(a.n, 0) AS BIGINT) AS arrivals,
       CAST(coalesce(a.n, 0) - coalesce(d.n, 0) AS BIGINT) AS net
FROM d FULL OUTER JOIN a ON d.station_id = a.station_id AND d.date = a.date
