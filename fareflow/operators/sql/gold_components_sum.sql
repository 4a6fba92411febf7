WITH {{silver}},
days AS (
    SELECT event_date, count(*) AS trip_count,
        sum(fare_amount::DECIMAL(18, 2)) AS fares, sum(tip_amount::DECIMAL(18, 2)) AS tips,
        sum(tolls_amount::DECIMAL(18, 2)) AS tolls, sum(total_amount::DECIMAL(18, 2)) AS total,
        fares + coalesce(tips, 0) + coalesce(tolls, 0) AS components
    FROM silver GROUP BY event_date
)
SELECT event_date, trip_count, fares::DOUBLE AS total_fare_amount, tips::DOUBLE AS total_tip_amount,
    tolls::DOUBLE AS total_tolls_amount, total::DOUBLE AS total_amount,
    components::DOUBLE AS components_sum, (total - components)::DOUBLE AS other_charges
FROM days
