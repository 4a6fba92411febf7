-- The n-th refund of a trip and amount cancels its n-th charge.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {{trip_key}}, fare_amount) AS n
    FROM raw_trips WHERE tpep_pickup_datetime IS NOT NULL AND fare_amount <> 0
),
marked AS (
    SELECT tpep_pickup_datetime::DATE AS event_date, fare_amount::DECIMAL(18, 2) AS fare,
        count(*) OVER (PARTITION BY {{trip_key}}, abs(fare_amount), n) = 2 AS paired
    FROM numbered
)
SELECT event_date, count(*) FILTER (fare > 0) AS charges, count(*) FILTER (fare < 0) AS refunds,
    count(*) FILTER (fare < 0 AND paired) AS "matched", count(*) FILTER (fare < 0 AND NOT paired) AS orphan_refunds,
    coalesce(sum(fare) FILTER (fare > 0), 0)::DOUBLE AS gross_fare_amount,
    coalesce(sum(fare) FILTER (fare > 0 AND NOT paired), 0)::DOUBLE AS net_fare_amount
FROM marked GROUP BY event_date
