-- Station ids with several gold rows, their names and largest position shift.
WITH g AS (SELECT station_id, count(*) AS versions, list_sort(list(DISTINCT station_name)) AS names,
                  count(*) - least(count(station_latitude), count(station_longitude)) AS nulls
           FROM gold_stations GROUP BY 1 HAVING count(*) > 1),
p AS (SELECT DISTINCT station_id, CAST(station_latitude AS DOUBLE) AS lat, CAST(station_longitude AS DOUBLE) AS lon
      FROM gold_stations),
d AS (SELECT a.station_id, max(2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS shift
      FROM p a JOIN p b ON a.station_id = b.station_id GROUP BY 1)
SELECT g.station_id, g.versions, g.names, CASE WHEN g.nulls > 0 THEN NULL ELSE d.shift END AS max_shift_m
FROM g LEFT JOIN d ON g.station_id = d.station_id
