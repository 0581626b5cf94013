-- First ride date per riding user and days from account start to it.
WITH f AS (SELECT user_id, min(start_date) AS first_ride_date FROM rides GROUP BY 1)
SELECT f.user_id, f.first_ride_date,
       DATE '1970-01-01' + CAST(p.start_date_id // 86400 AS INTEGER) AS account_start,
       CAST(f.first_ride_date - (DATE '1970-01-01' + CAST(p.start_date_id // 86400 AS INTEGER)) AS INTEGER) AS days_to_first_ride
FROM f LEFT JOIN profile p ON f.user_id = p.user_id
