SELECT period, mode, CAST(COUNT(DISTINCT (pu_location_id, do_location_id)) AS DOUBLE) AS routes
FROM (
    SELECT unnest([strftime(pickup_datetime, '%Y-%m'), concat(year(pickup_datetime), '-Q', quarter(pickup_datetime)), strftime(pickup_datetime, '%Y'), 'all']) AS period,
           mode, pu_location_id, do_location_id
    FROM (
        SELECT pickup_datetime, pu_location_id, do_location_id, 'yellow' AS mode FROM silver_yellow
        UNION ALL
        SELECT pickup_datetime, pu_location_id, do_location_id, 'rideshare' AS mode FROM silver_rideshare
    ) AS trips
    WHERE pu_location_id NOT IN (264, 265) AND do_location_id NOT IN (264, 265)
) AS served
GROUP BY 1, 2
