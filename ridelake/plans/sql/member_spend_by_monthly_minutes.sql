-- Member spend per band of minutes ridden per active month (width 10).
WITH spend AS (SELECT user_id, sum(payment_amount) AS spend FROM pays GROUP BY 1),
act AS (SELECT user_id, sum(total_trip_time_seconds) AS seconds,
               count(DISTINCT year(start_date) * 12 + month(start_date)) AS months
        FROM rides GROUP BY 1),
m AS (
  SELECT p.user_id, coalesce(s.spend, 0) AS spend,
         coalesce(CAST(floor(a.seconds / (60 * a.months * 10)) * 10 AS BIGINT), 0) AS band
  FROM profile p LEFT JOIN spend s ON p.user_id = s.user_id LEFT JOIN act a ON p.user_id = a.user_id
  WHERE p.is_member)
SELECT band, count(*) AS members, CAST(sum(spend) AS DECIMAL(22, 2)) AS total_amount,
       CAST(sum(spend) AS DOUBLE) / count(*) AS amount_per_member
FROM m GROUP BY 1
