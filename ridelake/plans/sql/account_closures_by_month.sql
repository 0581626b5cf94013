-- Closed accounts per month of closure and membership, with lifetime rides and spend.
WITH r AS (SELECT user_id, sum(trip_counter) AS rides FROM rides GROUP BY 1),
s AS (SELECT user_id, sum(payment_amount) AS spend FROM pays GROUP BY 1),
c AS (SELECT p.user_id, p.is_member, DATE '1970-01-01' + CAST(p.end_date_id // 86400 AS INTEGER) AS ed,
             coalesce(r.rides, 0) AS rides, coalesce(s.spend, 0) AS spend
      FROM profile p LEFT JOIN r ON p.user_id = r.user_id LEFT JOIN s ON p.user_id = s.user_id
      WHERE p.end_date_id IS NOT NULL)
SELECT CAST(year(ed) AS INTEGER) AS year, CAST(month(ed) AS INTEGER) AS month, is_member,
       count(*) AS closed_accounts, CAST(sum(rides) AS BIGINT) AS rides, CAST(sum(spend) AS DECIMAL(22, 2)) AS spend
FROM c GROUP BY 1, 2, 3
