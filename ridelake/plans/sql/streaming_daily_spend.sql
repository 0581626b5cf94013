-- Payments and amount per payment date, repeats counted once.
WITH p AS (SELECT DISTINCT payment_id, CASE WHEN regexp_full_match(date, x.iso) THEN try_cast(date AS DATE) END AS d,
                  try_cast(amount AS DECIMAL(12, 2)) AS amt FROM payments, iso_re x)
SELECT d AS date, count(*) AS payments, CAST(sum(amt) AS DECIMAL(22, 2)) AS total_amount
FROM p WHERE d IS NOT NULL AND amt IS NOT NULL GROUP BY 1
