WITH {{silver}},
readings AS (
    SELECT ingest_month, measure_name, reading
    FROM silver UNPIVOT (reading FOR measure_name IN (fare_amount, trip_distance, trip_duration_minutes))
),
samples AS (
    SELECT *, true AS is_current FROM readings
    UNION ALL
    SELECT strftime((ingest_month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m'), measure_name, reading, false
    FROM readings
),
curves AS (
    SELECT ingest_month, measure_name,
        count(*) FILTER (is_current) OVER pair AS n, count(*) FILTER (NOT is_current) OVER pair AS m,
        count(*) FILTER (is_current) OVER up_to AS i, count(*) FILTER (NOT is_current) OVER up_to AS j
    FROM samples
    WINDOW pair AS (PARTITION BY ingest_month, measure_name),
        up_to AS (PARTITION BY ingest_month, measure_name ORDER BY reading)
)
SELECT ingest_month, measure_name, n AS trip_count, m AS previous_trip_count, max(abs(i / n - j / m)) AS drift
FROM curves WHERE n > 0 AND m > 0 GROUP BY ALL
