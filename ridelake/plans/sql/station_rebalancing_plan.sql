-- Per station and day: flow, seven-day departures and the greatest midnight stock that a day of the seven needed.
WITH ends AS (
  SELECT start_station_id AS station_id, start_date AS date, start_at_time_id // 60 AS minute, 1 AS dep, 0 AS arr FROM rides
  UNION ALL
  SELECT end_station_id, end_date, end_at_time_id // 60, 0, 1 FROM rides),
known AS (SELECT * FROM ends WHERE station_id IS NOT NULL),
running AS (
  SELECT station_id, date, dep, arr,
         sum(dep - arr) OVER (PARTITION BY station_id, date ORDER BY minute RANGE UNBOUNDED PRECEDING) AS short
  FROM known),
daily AS (
  SELECT station_id, date, sum(dep) AS dep, sum(arr) AS arr, greatest(max(short), 0) AS need FROM running GROUP BY 1, 2),
days AS (
  SELECT DISTINCT station_id, date + CAST(n AS INTEGER) AS date FROM daily, range(7) AS t(n)
  WHERE date + CAST(n AS INTEGER) <= (SELECT max(date) FROM daily))
SELECT d.station_id, d.date,
       CAST(coalesce(sum(x.dep) FILTER (x.date = d.date), 0) AS BIGINT) AS departures,
       CAST(coalesce(sum(x.arr) FILTER (x.date = d.date), 0) AS BIGINT) AS arrivals,
       CAST(coalesce(sum(x.arr - x.dep) FILTER (x.date = d.date), 0) AS BIGINT) AS net,
       CAST(sum(x.dep) AS BIGINT) AS departures_7d, CAST(max(x.need) AS BIGINT) AS recommended_bikes
FROM days d JOIN daily x ON x.station_id = d.station_id AND x.date BETWEEN d.date - 6 AND d.date
GROUP BY 1, 2
