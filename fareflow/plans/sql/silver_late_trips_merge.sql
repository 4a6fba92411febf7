WITH existing AS (SELECT * EXCLUDE (ingest_month) FROM raw_trips WHERE {{is_clean}}),
late AS (
    SELECT * EXCLUDE (ingest_month) FROM raw_trips
    WHERE trip_distance > 0 AND fare_amount >= 0
        AND tpep_dropoff_datetime >= tpep_pickup_datetime + INTERVAL 1 MINUTE
        AND strftime(tpep_pickup_datetime, '%Y-%m') < ingest_month
        AND strftime(tpep_pickup_datetime, '%Y-%m') IN (SELECT ingest_month FROM raw_trips)
),
merged AS (
    SELECT *, false AS is_new FROM existing
    UNION ALL
    SELECT *, true FROM (SELECT * FROM late EXCEPT SELECT * FROM existing)
)
SELECT tpep_pickup_datetime::DATE AS event_date, count(*) FILTER (NOT is_new) AS existing_rows,
    count(*) FILTER (is_new) AS inserted_rows, {{revenue}} AS total_amount
FROM merged GROUP BY event_date
