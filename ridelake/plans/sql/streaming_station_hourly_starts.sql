-- Ride starts per station and clock hour over the whole trip table.
WITH t AS (SELECT start_station_id AS station_id,
                  CASE WHEN regexp_full_match(start_at, x.dfm) THEN try_strptime(start_at, '%d/%m/%Y %H:%M') END AS s
           FROM trips, iso_re x)
SELECT station_id, date_trunc('hour', s) AS window_start, date_trunc('hour', s) + INTERVAL 1 HOUR AS window_end,
       count(*) AS starts
FROM t WHERE s IS NOT NULL AND station_id IS NOT NULL GROUP BY 1, 2, 3
