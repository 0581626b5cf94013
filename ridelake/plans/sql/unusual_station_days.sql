-- Station days far from the median of the same weekday, eight weeks before and after.
WITH n AS (SELECT start_station_id AS station_id, start_date AS date, count(*) AS departures FROM rides WHERE start_station_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT station_id, min(date) AS first, max(date) AS last FROM n GROUP BY 1),
f AS (
  SELECT s.station_id, CAST(g.d AS DATE) AS date, coalesce(n.departures, 0) AS departures
  FROM s, unnest(generate_series(CAST(s.first AS TIMESTAMP), CAST(s.last AS TIMESTAMP), INTERVAL 1 DAY)) AS g(d)
  LEFT JOIN n ON n.station_id = s.station_id AND n.date = CAST(g.d AS DATE)),
o AS (
  SELECT a.station_id, a.date, a.departures, b.departures AS other
  FROM f a JOIN f b ON a.station_id = b.station_id AND a.date <> b.date AND (a.date - b.date) % 7 = 0 AND abs(a.date - b.date) <= 56),
e AS (SELECT station_id, date, any_value(departures) AS departures, median(other) AS expected FROM o GROUP BY 1, 2 HAVING count(*) >= 4),
d AS (
  SELECT e.station_id, e.date, any_value(e.departures) AS departures, any_value(e.expected) AS expected, median(abs(o.other - e.expected)) AS spread
  FROM e JOIN o ON e.station_id = o.station_id AND e.date = o.date GROUP BY 1, 2)
SELECT *, (departures - expected) / greatest(1, 1.4826 * spread) AS score FROM d
WHERE abs((departures - expected) / greatest(1, 1.4826 * spread)) > 3.5
