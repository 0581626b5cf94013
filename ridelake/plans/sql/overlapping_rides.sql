-- Pairs of one user's rides whose spans overlap, with the largest overlap over row versions.
WITH v AS (SELECT DISTINCT user_id, trip_id, start_s AS s, end_s AS e FROM rides WHERE total_trip_time_seconds > 0)
SELECT a.user_id, a.trip_id AS trip_id_a, b.trip_id AS trip_id_b, CAST(max(least(a.e, b.e) - greatest(a.s, b.s)) AS BIGINT)
         AS overlap_seconds
FROM v a JOIN v b ON a.user_id = b.user_id AND a.trip_id < b.trip_id AND a.s < b.e AND b.s < a.e
GROUP BY 1, 2, 3
