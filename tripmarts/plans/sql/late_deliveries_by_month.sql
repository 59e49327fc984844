SELECT year, month, mode, COUNT(*) AS trips,
       CAST(SUM(CASE WHEN CAST(regexp_extract(source_file, '_(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) * 12
                        + CAST(regexp_extract(source_file, '_(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER)
                        > year * 12 + month THEN 1 ELSE 0 END) AS BIGINT) AS late_trips
FROM (
    SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
           'yellow' AS mode, source_file
    FROM (SELECT tpep_pickup_datetime, source_file FROM yellow_trips_old
          UNION ALL SELECT tpep_pickup_datetime, source_file FROM yellow_trips_new) AS y
    WHERE year(tpep_pickup_datetime) IN (2019, 2020, 2025) AND tpep_pickup_datetime >= TIMESTAMP '2019-02-01 00:00:00'
    UNION ALL
    SELECT CAST(year(pickup_datetime) AS INTEGER), CAST(month(pickup_datetime) AS INTEGER), 'rideshare', source_file
    FROM rideshare_trips
    WHERE year(pickup_datetime) IN (2019, 2020, 2025) AND pickup_datetime >= TIMESTAMP '2019-02-01 00:00:00'
) AS study
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
