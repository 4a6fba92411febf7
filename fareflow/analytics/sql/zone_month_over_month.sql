WITH {{silver}},
counts AS (
    SELECT pulocationid, date_trunc('month', event_date) AS first_day, count(*) AS trips
    FROM silver WHERE pulocationid IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT pulocationid,
        unnest((SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH) FROM counts)) AS first_day
    FROM (SELECT DISTINCT pulocationid FROM counts)
),
ranked AS (
    SELECT pulocationid, strftime(first_day, '%Y-%m') AS ingest_month, coalesce(trips, 0) AS trip_count,
        trip_count / day(last_day(first_day)) AS trips_per_day,
        (rank() OVER (PARTITION BY first_day ORDER BY trip_count DESC))::INTEGER AS place
    FROM grid LEFT JOIN counts USING (pulocationid, first_day)
)
SELECT pulocationid, ingest_month, trip_count, trips_per_day,
    trips_per_day / nullif(lag(trips_per_day) OVER history, 0) AS growth,
    place, lag(place) OVER history - place AS places_gained
FROM ranked WINDOW history AS (PARTITION BY pulocationid ORDER BY ingest_month)
