-- Trip rows that cannot enter gold_trips, with the first reason.
SELECT trip_id, rider_id,
       CASE WHEN NOT coalesce(regexp_full_match(start_at, x.dfm) AND try_strptime(start_at, '%d/%m/%Y %H:%M') IS NOT NULL, false)
              OR NOT coalesce(regexp_full_match(ended_at, x.dfm) AND try_strptime(ended_at, '%d/%m/%Y %H:%M') IS NOT NULL, false)
            THEN 'bad_time'
            WHEN rider_id IS NULL THEN 'null_rider'
            WHEN rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL) THEN 'unknown_rider' END AS reason
FROM trips, iso_re x
WHERE reason IS NOT NULL
