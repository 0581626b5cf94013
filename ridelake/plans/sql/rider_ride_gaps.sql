-- Shortest, longest and mean gap between a user's consecutive ride starts.
WITH g AS (SELECT user_id, start_s, start_s - lag(start_s) OVER (PARTITION BY user_id ORDER BY start_s) AS gap FROM rides)
SELECT user_id, count(*) AS rides, CAST(min(gap) AS BIGINT) AS min_gap_seconds, CAST(max(gap) AS BIGINT) AS max_gap_seconds,
       CASE WHEN count(*) > 1 THEN CAST(max(start_s) - min(start_s) AS DOUBLE) / (count(*) - 1) END AS mean_gap_seconds
FROM g GROUP BY 1
