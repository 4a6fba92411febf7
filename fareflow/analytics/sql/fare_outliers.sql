WITH {{silver}},
routes AS (
    SELECT pulocationid, dolocationid, quantile_disc(fare_amount::DECIMAL(18, 2), 0.25) AS q1,
        quantile_disc(fare_amount::DECIMAL(18, 2), 0.75) AS q3, 3 * greatest(q3 - q1, 1) AS reach
    FROM silver GROUP BY pulocationid, dolocationid HAVING count(*) >= 8
)
SELECT {{trip_key}}, trip_distance, fare_amount, q1::DOUBLE AS route_q1, q3::DOUBLE AS route_q3,
    if(fare_amount < q1, 'low', 'high') AS direction
FROM silver JOIN routes USING (pulocationid, dolocationid)
WHERE fare_amount::DECIMAL(18, 2) NOT BETWEEN q1 - reach AND q3 + reach
