-- Money and rides per month of either fact.
WITH p AS (SELECT year(pay_date) AS y, month(pay_date) AS m, sum(payment_amount) AS amt FROM pays GROUP BY 1, 2),
r AS (SELECT year(start_date) AS y, month(start_date) AS m, sum(trip_counter) AS n FROM rides GROUP BY 1, 2)
SELECT CAST(coalesce(p.y, r.y) AS INTEGER) AS year, CAST(coalesce(p.m, r.m) AS INTEGER) AS month,
       CAST(coalesce(p.amt, 0) AS DECIMAL(22, 2)) AS total_amount, CAST(coalesce(r.n, 0) AS BIGINT) AS rides,
       CASE WHEN coalesce(r.n, 0) <> 0 THEN CAST(coalesce(p.amt, 0) AS DOUBLE) / r.n END AS amount_per_ride
FROM p FULL OUTER JOIN r ON p.y = r.y AND p.m = r.m
