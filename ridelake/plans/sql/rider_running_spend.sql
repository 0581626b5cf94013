-- Each payment with the user's spend up to and including its day.
SELECT payment_id, user_id, pay_date AS payment_date, payment_amount,
       CAST(sum(payment_amount) OVER (PARTITION BY user_id ORDER BY payment_date_id
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22, 2)) AS running_spend
FROM pays
