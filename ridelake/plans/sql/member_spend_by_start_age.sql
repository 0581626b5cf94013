-- Member spend per age at account start.
WITH spend AS (SELECT user_id, sum(payment_amount) AS spend FROM pays GROUP BY 1),
m AS (
  SELECT p.user_id, coalesce(s.spend, 0) AS spend,
         CAST(floor(date_diff('day', p.birth_date, DATE '1970-01-01' + CAST(p.start_date_id // 86400 AS INTEGER)) / 365.25)
              AS INTEGER) AS start_age
  FROM profile p LEFT JOIN spend s ON p.user_id = s.user_id WHERE p.is_member)
SELECT start_age, count(*) AS members, CAST(sum(spend) AS DECIMAL(22, 2)) AS total_amount,
       CAST(sum(spend) AS DOUBLE) / count(*) AS amount_per_member
FROM m GROUP BY 1
