-- gold_trips.
SELECT * FROM gold_trips
