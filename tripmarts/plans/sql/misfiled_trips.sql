SELECT source_file, feed, COUNT(*) AS rows,
       CAST(SUM(CASE WHEN pickup IS NOT NULL
                      AND (year(pickup) <> CAST(regexp_extract(source_file, '_(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER)
                        OR month(pickup) <> CAST(regexp_extract(source_file, '_(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER))
                     THEN 1 ELSE 0 END) AS BIGINT) AS outside_month
FROM (
    SELECT source_file, tpep_pickup_datetime AS pickup, 'yellow' AS feed FROM yellow_trips_old
    UNION ALL
    SELECT source_file, tpep_pickup_datetime, 'yellow' FROM yellow_trips_new
    UNION ALL
    SELECT source_file, pickup_datetime, 'rideshare' FROM rideshare_trips
) AS files
GROUP BY 1, 2
ORDER BY 1
