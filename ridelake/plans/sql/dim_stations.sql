-- gold_stations.
SELECT * FROM gold_stations
