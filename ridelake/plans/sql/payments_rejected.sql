-- Payment rows that cannot enter gold_payments or enter it damaged, with the first reason.
SELECT payment_id, rider_id,
       CASE WHEN NOT coalesce(regexp_full_match(date, x.iso) AND try_cast(date AS DATE) IS NOT NULL, false) THEN 'bad_date'
            WHEN try_cast(amount AS DECIMAL(12, 2)) IS NULL THEN 'bad_amount'
            WHEN rider_id IS NULL THEN 'null_rider'
            WHEN rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL) THEN 'unknown_rider'
            WHEN NOT coalesce(regexp_full_match(payment_id, x.int_re) AND try_cast(payment_id AS INTEGER) IS NOT NULL, false)
              THEN 'bad_payment_id' END AS reason
FROM payments, iso_re x
WHERE reason IS NOT NULL
