count(*) AS trip_count,
sum(fare_amount::DECIMAL(18, 2))::DOUBLE AS total_fare_amount,
sum(tip_amount::DECIMAL(18, 2))::DOUBLE AS total_tip_amount,
sum(tolls_amount::DECIMAL(18, 2))::DOUBLE AS total_tolls_amount,
{{revenue}} AS total_amount,
-- A mean of whole units s / n is rounded half up as (2s + n) // 2n.
(2 * sum((trip_distance * 1000)::BIGINT) + count(*)) // (2 * count(*)) / 1000 AS avg_trip_distance,
(2 * sum(trip_duration_minutes * 100) + count(*)) // (2 * count(*)) / 100 AS avg_trip_duration_minutes,
(2 * sum((fare_per_mile * 1000)::BIGINT) + count(*)) // (2 * count(*)) / 1000 AS avg_fare_per_mile,
quantile_disc(fare_per_mile, 0.5) AS p50_fare_per_mile,
quantile_disc(fare_per_mile, 0.95) AS p95_fare_per_mile
