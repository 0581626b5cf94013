-- Payments and exact spend per (year, month).
SELECT CAST(year(pay_date) AS INTEGER) AS year, CAST(month(pay_date) AS INTEGER) AS month,
       count(*) AS payments, CAST(sum(payment_amount) AS DECIMAL(22, 2)) AS total_amount,
       CAST(sum(payment_amount) AS DOUBLE) / count(*) AS avg_amount
FROM pays GROUP BY 1, 2
