-- How often a user's ride starts where the previous one ended.
WITH o AS (
  SELECT user_id, start_station_id,
         lag(end_station_id) OVER (PARTITION BY user_id ORDER BY start_s NULLS FIRST, end_s NULLS FIRST,
                                   trip_id NULLS FIRST, start_station_id NULLS FIRST, end_station_id NULLS FIRST) AS prev_end
  FROM rides)
SELECT user_id, count(*) AS rides, count(*) - 1 AS pairs,
       count(CASE WHEN start_station_id = prev_end THEN 1 END) AS chained,
       CASE WHEN count(*) > 1 THEN CAST(count(CASE WHEN start_station_id = prev_end THEN 1 END) AS DOUBLE) / (count(*) - 1) END
         AS chain_share
FROM o GROUP BY 1
