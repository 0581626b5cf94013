-- Sessions of each rider's starts separated by at least 30 idle minutes.
WITH t AS (SELECT rider_id, CASE WHEN regexp_full_match(start_at, x.dfm) THEN try_strptime(start_at, '%d/%m/%Y %H:%M') END AS s
           FROM trips, iso_re x),
v AS (SELECT rider_id, s, CASE WHEN s - lag(s) OVER (PARTITION BY rider_id ORDER BY s) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END
             AS brk FROM t WHERE rider_id IS NOT NULL AND s IS NOT NULL),
g AS (SELECT rider_id, s, sum(brk) OVER (PARTITION BY rider_id ORDER BY s ROWS UNBOUNDED PRECEDING) AS sid FROM v)
SELECT rider_id, min(s) AS session_start, max(s) + INTERVAL 30 MINUTE AS session_end, count(*) AS rides
FROM g GROUP BY rider_id, sid
