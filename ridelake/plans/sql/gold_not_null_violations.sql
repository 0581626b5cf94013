-- NULLs per required column of the deduplicated facts.
SELECT 'gold_trips' AS table_name, c AS column_name, n AS null_rows FROM (
  SELECT 'trip_counter' AS c, count(*) FILTER (WHERE trip_counter IS NULL) AS n FROM gold_trips
  UNION ALL SELECT 'start_at_time_id', count(*) FILTER (WHERE start_at_time_id IS NULL) FROM gold_trips
  UNION ALL SELECT 'start_at_date_id', count(*) FILTER (WHERE start_at_date_id IS NULL) FROM gold_trips
  UNION ALL SELECT 'end_at_time_id', count(*) FILTER (WHERE end_at_time_id IS NULL) FROM gold_trips
  UNION ALL SELECT 'end_at_date_id', count(*) FILTER (WHERE end_at_date_id IS NULL) FROM gold_trips
  UNION ALL SELECT 'total_trip_time_seconds', count(*) FILTER (WHERE total_trip_time_seconds IS NULL) FROM gold_trips
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM gold_trips)
UNION ALL
SELECT 'gold_payments', c, n FROM (
  SELECT 'user_id' AS c, count(*) FILTER (WHERE user_id IS NULL) AS n FROM gold_payments
  UNION ALL SELECT 'payment_date_id', count(*) FILTER (WHERE payment_date_id IS NULL) FROM gold_payments
  UNION ALL SELECT 'payment_amount', count(*) FILTER (WHERE payment_amount IS NULL) FROM gold_payments)
