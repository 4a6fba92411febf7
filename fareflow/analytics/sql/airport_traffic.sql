WITH {{silver}},
{{zones}},
ends AS (
    SELECT *, 'from' AS direction, pulocationid AS locationid FROM silver
    UNION ALL
    SELECT *, 'to', dolocationid FROM silver
)
SELECT event_date, locationid, direction, count(*) AS trip_count, count(*) FILTER (ratecodeid = 2) AS flat_fare_trips,
    {{revenue}} AS total_amount, sum(airport_fee::DECIMAL(18, 2))::DOUBLE AS total_airport_fee,
    sum(trip_duration_minutes) / count(*) AS avg_minutes
FROM ends JOIN zones USING (locationid) WHERE service_zone = 'Air Terminal' GROUP BY ALL
