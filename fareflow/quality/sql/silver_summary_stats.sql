WITH {{silver}}
SELECT min(trip_duration_minutes) AS min_duration,
    quantile_disc(trip_duration_minutes, 0.5) AS p50_duration,
    quantile_disc(trip_duration_minutes, 0.99) AS p99_duration,
    max(trip_duration_minutes) AS max_duration,
    quantile_disc(fare_per_mile, 0.5) AS p50_fare_per_mile,
    quantile_disc(fare_per_mile, 0.99) AS p99_fare_per_mile
FROM silver
