-- Share of each account-start cohort riding k months after its start month.
WITH c AS (
  SELECT user_id, DATE '1970-01-01' + CAST(start_date_id // 86400 AS INTEGER) AS sd FROM profile
  WHERE start_date_id IS NOT NULL),
c2 AS (SELECT user_id, year(sd) * 12 + month(sd) - 1 AS cohort FROM c),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM c2 GROUP BY 1),
a AS (SELECT DISTINCT user_id, year(start_date) * 12 + month(start_date) - 1 AS active FROM rides),
o AS (SELECT c2.cohort, CAST(a.active - c2.cohort AS INTEGER) AS month_offset, count(*) AS active_users
      FROM c2 JOIN a ON c2.user_id = a.user_id WHERE a.active >= c2.cohort GROUP BY 1, 2)
SELECT make_date(CAST(o.cohort // 12 AS INTEGER), CAST(o.cohort % 12 + 1 AS INTEGER), 1) AS cohort_month,
       o.month_offset, s.cohort_size, o.active_users, CAST(o.active_users AS DOUBLE) / s.cohort_size AS retention
FROM o JOIN sizes s ON o.cohort = s.cohort
