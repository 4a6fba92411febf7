WITH {{silver}},
{{reissued_silver}},
overwritten AS (
    SELECT *, false AS replaced FROM silver WHERE event_date NOT IN (SELECT event_date FROM reissued_silver)
    UNION ALL
    SELECT *, true FROM reissued_silver
)
SELECT event_date, count(*) AS trip_count, sum(fare_amount::DECIMAL(18, 2))::DOUBLE AS total_fare_amount,
    sum(tip_amount::DECIMAL(18, 2))::DOUBLE AS total_tip_amount, {{revenue}} AS total_amount, replaced
FROM overwritten GROUP BY event_date, replaced
