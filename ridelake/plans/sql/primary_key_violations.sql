-- NULL or repeated keys of the sources and gold tables.
SELECT 'riders' AS table_name, rider_id AS key_value, count(*) AS rows FROM riders GROUP BY 2
  HAVING rider_id IS NULL OR count(*) > 1
UNION ALL SELECT 'stations', station_id, count(*) FROM stations GROUP BY 2 HAVING station_id IS NULL OR count(*) > 1
UNION ALL SELECT 'trips', trip_id, count(*) FROM trips GROUP BY 2 HAVING trip_id IS NULL OR count(*) > 1
UNION ALL SELECT 'payments', payment_id, count(*) FROM payments GROUP BY 2 HAVING payment_id IS NULL OR count(*) > 1
UNION ALL SELECT 'gold_users', CAST(user_id AS VARCHAR), count(*) FROM gold_users GROUP BY user_id
  HAVING user_id IS NULL OR count(*) > 1
UNION ALL SELECT 'gold_stations', station_id, count(*) FROM gold_stations GROUP BY 2
  HAVING station_id IS NULL OR count(*) > 1
UNION ALL SELECT 'gold_trips', trip_id, count(*) FROM gold_trips GROUP BY 2 HAVING trip_id IS NULL OR count(*) > 1
UNION ALL SELECT 'gold_payments', CAST(payment_id AS VARCHAR), count(*) FROM gold_payments GROUP BY payment_id
  HAVING payment_id IS NULL OR count(*) > 1
