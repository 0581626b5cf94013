-- The 100 members who spent the most.
WITH s AS (SELECT user_id, count(*) AS payments, sum(payment_amount) AS spend FROM pays GROUP BY 1),
m AS (SELECT p.user_id, coalesce(s.payments, 0) AS payments, coalesce(s.spend, 0) AS spend
      FROM profile p LEFT JOIN s ON p.user_id = s.user_id WHERE p.is_member)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, user_id) AS INTEGER) AS rank, user_id,
       CAST(payments AS BIGINT) AS payments, CAST(spend AS DECIMAL(22, 2)) AS spend
FROM m QUALIFY rank <= 100
