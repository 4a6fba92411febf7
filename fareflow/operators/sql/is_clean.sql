trip_distance > 0
AND fare_amount >= 0
AND strftime(tpep_pickup_datetime, '%Y-%m') = ingest_month
AND tpep_dropoff_datetime >= tpep_pickup_datetime + INTERVAL 1 MINUTE
