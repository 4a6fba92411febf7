WITH {{silver}}
SELECT ingest_month, pulocationid, dolocationid, count(*) AS estimated_trips,
    (sum(count(*)) OVER (PARTITION BY ingest_month))::BIGINT AS month_trips
FROM silver WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY ingest_month, pulocationid, dolocationid
QUALIFY estimated_trips * 1000 >= month_trips * 2
