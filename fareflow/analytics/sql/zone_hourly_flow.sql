WITH {{silver}},
ends AS (
    SELECT pulocationid AS locationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start, true AS leaves
    FROM silver
    UNION ALL
    SELECT dolocationid, date_trunc('hour', tpep_dropoff_datetime), false FROM silver
),
hours AS (
    SELECT locationid, hour_start, count(*) FILTER (leaves) AS pickups, count(*) FILTER (NOT leaves) AS dropoffs
    FROM ends WHERE locationid IS NOT NULL GROUP BY ALL
)
SELECT *, dropoffs - pickups AS net_inflow,
    (sum(dropoffs - pickups) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start))::BIGINT
        AS net_since_midnight
FROM hours
