WITH {{silver}}
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration_minutes, trip_distance, fare_amount,
    fare_per_mile, event_date, ingest_month
FROM silver
ORDER BY tpep_pickup_datetime DESC, tpep_dropoff_datetime DESC, trip_distance DESC, fare_amount DESC
LIMIT 10
