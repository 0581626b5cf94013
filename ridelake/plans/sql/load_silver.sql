-- Row counts of the four silver tables.
SELECT 'silver_riders' AS table_name, count(*) AS row_count FROM riders
UNION ALL SELECT 'silver_stations', count(*) FROM stations
UNION ALL SELECT 'silver_trips', count(*) FROM trips
UNION ALL SELECT 'silver_payments', count(*) FROM payments
