WITH {{silver}},
layered AS (
    SELECT 'bronze' AS layer, ingest_month AS partition_value, vendorid, tpep_pickup_datetime, total_amount FROM raw_trips
    UNION ALL
    SELECT unnest(['silver', 'gold']), event_date::VARCHAR, vendorid, tpep_pickup_datetime, total_amount FROM silver
),
judged AS (
    SELECT *, (vendorid = 4 AND tpep_pickup_datetime::DATE BETWEEN '2024-01-25' AND '2024-02-07') IS NOT TRUE AS stays
    FROM layered
)
SELECT layer, partition_value, count(*) AS trips_before, count(*) FILTER (stays) AS trips_after,
    (sum(total_amount::DECIMAL(18, 2)) FILTER (stays))::DOUBLE AS amount_after
FROM judged GROUP BY ALL
