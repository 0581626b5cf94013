-- Child references that are NULL or match no parent.
SELECT 'trips.rider_id' AS relation, rider_id AS key_value, count(*) AS rows FROM trips
  WHERE rider_id IS NULL OR rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'payments.rider_id', rider_id, count(*) FROM payments
  WHERE rider_id IS NULL OR rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'trips.start_station_id', start_station_id, count(*) FROM trips
  WHERE start_station_id IS NULL OR start_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
  GROUP BY 2
UNION ALL SELECT 'trips.end_station_id', end_station_id, count(*) FROM trips
  WHERE end_station_id IS NULL OR end_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
  GROUP BY 2
