tpep_pickup_datetime::DATE AS event_date,
date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes,
round((fare_amount / nullif(trip_distance, 0))::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS fare_per_mile
