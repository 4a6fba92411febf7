WITH layer_rows AS (
    SELECT 'bronze' AS layer, * FROM raw_trips
    UNION ALL
    SELECT 'silver', * FROM raw_trips WHERE {{is_clean}}
),
counts AS (
    SELECT layer, count(ingest_month) AS checked_rows,
        count(ingest_month) FILTER (tpep_pickup_datetime IS NULL) AS null_pickup,
        count(ingest_month) FILTER (tpep_dropoff_datetime IS NULL) AS null_dropoff,
        count(*) FILTER (trip_distance <= 0) AS nonpositive_distance,
        count(*) FILTER (fare_amount < 0) AS negative_fare,
        count(*) FILTER (tpep_dropoff_datetime < tpep_pickup_datetime + INTERVAL 1 MINUTE) AS nonpositive_duration
    FROM (VALUES ('bronze'), ('silver')) layers (layer) LEFT JOIN layer_rows USING (layer)
    GROUP BY layer
)
SELECT layer, check_name, violations, checked_rows
FROM counts UNPIVOT (
    violations FOR check_name IN (null_pickup, null_dropoff, nonpositive_distance, negative_fare, nonpositive_duration)
)
