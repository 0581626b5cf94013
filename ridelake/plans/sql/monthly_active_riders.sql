-- Active riders, active members and rides per month.
SELECT CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month,
       count(DISTINCT r.user_id) AS active_riders,
       count(DISTINCT CASE WHEN p.is_member THEN r.user_id END) AS active_members,
       CAST(sum(trip_counter) AS BIGINT) AS rides
FROM rides r LEFT JOIN profile p ON r.user_id = p.user_id GROUP BY 1, 2
