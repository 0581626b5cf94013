-- Row counts of the four bronze datasets.
SELECT 'bronze_riders' AS table_name, count(*) AS row_count FROM riders
UNION ALL SELECT 'bronze_stations', count(*) FROM stations
UNION ALL SELECT 'bronze_trips', count(*) FROM trips
UNION ALL SELECT 'bronze_payments', count(*) FROM payments
