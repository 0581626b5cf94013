-- Lifetime rides, ride time, payments, spend and activity span per user.
WITH r AS (SELECT user_id, sum(trip_counter) AS rides, sum(total_trip_time_seconds) AS secs,
                  min(start_date) AS f, max(start_date) AS l FROM rides GROUP BY 1),
p AS (SELECT user_id, count(*) AS payments, sum(payment_amount) AS spend, min(pay_date) AS f, max(pay_date) AS l
      FROM pays GROUP BY 1)
SELECT coalesce(r.user_id, p.user_id) AS user_id, CAST(coalesce(r.rides, 0) AS BIGINT) AS rides,
       CAST(coalesce(r.secs, 0) AS BIGINT) AS total_seconds, CAST(coalesce(p.payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(p.spend, 0) AS DECIMAL(22, 2)) AS spend,
       least(r.f, p.f) AS first_activity, greatest(r.l, p.l) AS last_activity
FROM r FULL OUTER JOIN p ON r.user_id = p.user_id
