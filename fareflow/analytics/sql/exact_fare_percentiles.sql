WITH {{zoned_silver}},
sorted AS (
    SELECT ingest_month, pu_borough, count(*) AS trip_count, list_sort(list(fare_amount / trip_distance)) AS rates
    FROM zoned_silver GROUP BY ALL
)
SELECT ingest_month, pu_borough, trip_count,
    rates[(50 * trip_count + 99) // 100] AS p50_fare_per_mile,
    rates[(95 * trip_count + 99) // 100] AS p95_fare_per_mile,
    rates[(99 * trip_count + 99) // 100] AS p99_fare_per_mile
FROM sorted
