WITH {{latest_delivery}},
months AS (SELECT DISTINCT (ingest_month || '-01')::TIMESTAMP AS first_hour FROM latest_delivery),
hours AS (SELECT unnest(range(first_hour, first_hour + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS hour_start FROM months),
busy AS (
    SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips
    FROM latest_delivery WHERE {{is_clean}} GROUP BY hour_start
)
SELECT hour_start::DATE AS event_date, coalesce(sum(trips), 0)::BIGINT AS trip_count,
    (24 - count(trips))::INTEGER AS empty_hours,
    (min(hour(hour_start)) FILTER (trips IS NULL))::INTEGER AS first_empty_hour
FROM hours LEFT JOIN busy USING (hour_start) GROUP BY event_date
