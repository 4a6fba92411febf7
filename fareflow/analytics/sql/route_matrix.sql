WITH {{silver}}
SELECT ingest_month, pulocationid, dolocationid, count(*) AS trip_count, {{revenue}} AS total_amount,
    sum((trip_distance * 100)::BIGINT) / (100 * count(*)) AS avg_trip_distance,
    quantile_disc(trip_duration_minutes, 0.5) AS median_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY ingest_month, pulocationid) AS share_of_origin
FROM silver WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY ingest_month, pulocationid, dolocationid
