CASE
    WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
    WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff'
    WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'bad_distance'
    WHEN fare_amount IS NULL OR fare_amount < 0 THEN 'bad_fare'
    WHEN strftime(tpep_pickup_datetime, '%Y-%m') <> ingest_month THEN 'wrong_month'
    WHEN tpep_dropoff_datetime < tpep_pickup_datetime + INTERVAL 1 MINUTE THEN 'short_duration'
END
