WITH offers AS (
    SELECT pu_location_id AS pu, do_location_id AS dz, pickup_datetime AS at, MIN(fare_amount) AS fare
    FROM silver_rideshare
    WHERE pu_location_id NOT IN (264, 265) AND do_location_id NOT IN (264, 265) AND fare_amount IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT pickup_datetime, pu_location_id, do_location_id, yellow_fare,
       CASE WHEN earlier THEN before_at ELSE after_at END AS offer_pickup,
       CASE WHEN earlier THEN before_fare ELSE after_fare END AS offer_fare,
       COALESCE(abs(epoch_us(CASE WHEN earlier THEN before_at ELSE after_at END) - epoch_us(pickup_datetime)) <= 600000000, false) AS alternative
FROM (
    SELECT y.pickup_datetime, y.pu_location_id, y.do_location_id, y.fare_amount AS yellow_fare,
           b.at AS before_at, b.fare AS before_fare, a.at AS after_at, a.fare AS after_fare,
           a.at IS NULL OR COALESCE(epoch_us(y.pickup_datetime) - epoch_us(b.at) <= epoch_us(a.at) - epoch_us(y.pickup_datetime), false) AS earlier
    FROM silver_yellow AS y
    ASOF LEFT JOIN offers AS b ON y.pu_location_id = b.pu AND y.do_location_id = b.dz AND y.pickup_datetime >= b.at
    ASOF LEFT JOIN offers AS a ON y.pu_location_id = a.pu AND y.do_location_id = a.dz AND y.pickup_datetime <= a.at
) AS both_sides
