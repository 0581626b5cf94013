-- Rides and ride seconds in one-hour windows starting every quarter hour.
WITH t AS (SELECT CASE WHEN regexp_full_match(start_at, x.dfm) THEN try_strptime(start_at, '%d/%m/%Y %H:%M') END AS s,
                  CASE WHEN regexp_full_match(ended_at, x.dfm) THEN try_strptime(ended_at, '%d/%m/%Y %H:%M') END AS e
           FROM trips, iso_re x),
v AS (SELECT s, CAST(epoch(e) - epoch(s) AS BIGINT) AS secs FROM t WHERE s IS NOT NULL AND e IS NOT NULL),
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, s) - INTERVAL 15 MINUTE * k AS window_start, secs
      FROM v, range(0, 4) r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS rides, CAST(sum(secs) AS BIGINT) AS total_seconds
FROM w GROUP BY 1, 2
