-- Source values that would fail or be cut by the silver length limits.
WITH v AS (
  SELECT 'riders' AS t, 'rider_id' AS c, 50 AS lim, rider_id AS v FROM riders
  UNION ALL SELECT 'riders', 'first', 50, first FROM riders
  UNION ALL SELECT 'riders', 'last', 50, last FROM riders
  UNION ALL SELECT 'riders', 'address', 100, address FROM riders
  UNION ALL SELECT 'riders', 'birthday', 50, birthday FROM riders
  UNION ALL SELECT 'riders', 'account_start_date', 50, account_start_date FROM riders
  UNION ALL SELECT 'riders', 'account_end_date', 50, account_end_date FROM riders
  UNION ALL SELECT 'riders', 'is_member', 50, is_member FROM riders
  UNION ALL SELECT 'stations', 'station_id', 50, station_id FROM stations
  UNION ALL SELECT 'stations', 'name', 75, name FROM stations
  UNION ALL SELECT 'stations', 'latitude', 50, latitude FROM stations
  UNION ALL SELECT 'stations', 'longitude', 50, longitude FROM stations
  UNION ALL SELECT 'trips', 'trip_id', 50, trip_id FROM trips
  UNION ALL SELECT 'trips', 'rideable_type', 75, rideable_type FROM trips
  UNION ALL SELECT 'trips', 'start_at', 50, start_at FROM trips
  UNION ALL SELECT 'trips', 'ended_at', 50, ended_at FROM trips
  UNION ALL SELECT 'trips', 'start_station_id', 50, start_station_id FROM trips
  UNION ALL SELECT 'trips', 'end_station_id', 50, end_station_id FROM trips
  UNION ALL SELECT 'trips', 'rider_id', 50, rider_id FROM trips
  UNION ALL SELECT 'payments', 'payment_id', 50, payment_id FROM payments
  UNION ALL SELECT 'payments', 'date', 50, date FROM payments
  UNION ALL SELECT 'payments', 'amount', 50, amount FROM payments
  UNION ALL SELECT 'payments', 'rider_id', 50, rider_id FROM payments)
SELECT t AS table_name, c AS column_name, CAST(lim AS INTEGER) AS char_limit,
       count(*) FILTER (WHERE length(rtrim(v)) > lim) AS violations,
       count(*) FILTER (WHERE length(v) > lim AND length(rtrim(v)) <= lim) AS cut_values,
       CAST(max(length(v)) AS INTEGER) AS max_length
FROM v GROUP BY 1, 2, 3
