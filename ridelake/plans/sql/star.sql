-- Gold tables of the star, computed from the four text sources (DuckDB dialect).
-- Each query file is a SELECT over these relations.
iso_re AS (SELECT '[0-9]{4}-[0-9]{2}-[0-9]{2}' AS iso, '[+-]?[0-9]+' AS int_re,
                  '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}' AS dfm),
rider_keys AS (
  SELECT DISTINCT r.rider_id,
         CASE WHEN regexp_full_match(r.rider_id, x.int_re) THEN try_cast(r.rider_id AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(r.birthday, x.iso) THEN try_cast(r.birthday AS DATE) END AS birth_date
  FROM riders r, iso_re x WHERE r.rider_id IS NOT NULL
),
trip_times AS (
  SELECT t.trip_id, t.rideable_type, t.start_station_id, t.end_station_id, k.user_id, k.birth_date,
         CASE WHEN regexp_full_match(t.start_at, x.dfm) THEN try_strptime(t.start_at, '%d/%m/%Y %H:%M') END AS s,
         CASE WHEN regexp_full_match(t.ended_at, x.dfm) THEN try_strptime(t.ended_at, '%d/%m/%Y %H:%M') END AS e
  FROM trips t JOIN rider_keys k ON t.rider_id = k.rider_id, iso_re x
),
gold_trips AS (
  SELECT DISTINCT trip_id, 1 AS trip_counter,
         CAST(hour(s) * 3600 + minute(s) * 60 AS INTEGER) AS start_at_time_id,
         CAST(epoch(date_trunc('day', s)) AS BIGINT) AS start_at_date_id,
         CAST(hour(e) * 3600 + minute(e) * 60 AS INTEGER) AS end_at_time_id,
         CAST(epoch(date_trunc('day', e)) AS BIGINT) AS end_at_date_id,
         CAST(epoch(e) - epoch(s) AS INTEGER) AS total_trip_time_seconds,
         user_id, rideable_type,
         CAST(floor(date_diff('day', birth_date, DATE '2023-01-01') / 365.25) AS INTEGER) AS age,
         start_station_id, end_station_id,
         CAST(floor(date_diff('day', birth_date, CAST(s AS DATE)) / 365.25) AS INTEGER) AS age_at_ride
  FROM trip_times
),
gold_payments AS (
  SELECT DISTINCT
         CASE WHEN regexp_full_match(p.payment_id, x.int_re) THEN try_cast(p.payment_id AS INTEGER) END AS payment_id,
         CASE WHEN regexp_full_match(p.rider_id, x.int_re) THEN try_cast(p.rider_id AS INTEGER) END AS user_id,
         CAST(epoch(CAST(CASE WHEN regexp_full_match(p.date, x.iso) THEN try_cast(p.date AS DATE) END AS TIMESTAMP)) AS BIGINT)
           AS payment_date_id,
         try_cast(p.amount AS DECIMAL(12, 2)) AS payment_amount
  FROM payments p, iso_re x
  WHERE p.rider_id IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)
),
gold_users AS (
  SELECT DISTINCT
         CASE WHEN regexp_full_match(r.rider_id, x.int_re) THEN try_cast(r.rider_id AS INTEGER) END AS user_id,
         CASE WHEN length(r.address) > 100 AND length(rtrim(r.address)) <= 100 THEN substr(r.address, 1, 100)
              ELSE r.address END AS address,
         r.first AS first_name, r.last AS second_name,
         CASE WHEN regexp_full_match(r.birthday, x.iso) THEN try_cast(r.birthday AS DATE) END AS birth_date,
         CASE lower(trim(r.is_member)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_member,
         CAST(epoch(CAST(CASE WHEN regexp_full_match(r.account_start_date, x.iso)
                              THEN try_cast(r.account_start_date AS DATE) END AS TIMESTAMP)) AS BIGINT) AS member_start_date_id,
         CAST(epoch(CAST(CASE WHEN regexp_full_match(r.account_end_date, x.iso)
                              THEN try_cast(r.account_end_date AS DATE) END AS TIMESTAMP)) AS BIGINT) AS member_end_date_id
  FROM riders r, iso_re x
),
gold_stations AS (
  SELECT DISTINCT station_id,
         CASE WHEN length(name) > 75 AND length(rtrim(name)) <= 75 THEN substr(name, 1, 75) ELSE name END AS station_name,
         try_cast(latitude AS FLOAT) AS station_latitude,
         try_cast(longitude AS FLOAT) AS station_longitude
  FROM stations
),
profile AS (
  SELECT user_id, max(is_member) AS is_member, min(birth_date) AS birth_date,
         min(member_start_date_id) AS start_date_id, max(member_end_date_id) AS end_date_id
  FROM gold_users WHERE user_id IS NOT NULL GROUP BY user_id
),
station_names AS (
  SELECT station_id, min(station_name) AS station_name FROM gold_stations GROUP BY station_id
),
rides AS (
  SELECT *, DATE '1970-01-01' + CAST(start_at_date_id // 86400 AS INTEGER) AS start_date,
         DATE '1970-01-01' + CAST(end_at_date_id // 86400 AS INTEGER) AS end_date,
         start_at_date_id + start_at_time_id AS start_s, end_at_date_id + end_at_time_id AS end_s
  FROM gold_trips
),
pays AS (
  SELECT *, DATE '1970-01-01' + CAST(payment_date_id // 86400 AS INTEGER) AS pay_date FROM gold_payments
)
