WITH ends AS (
    SELECT 'pickup' AS trip_end, pulocationid AS locationid, ingest_month FROM raw_trips
    UNION ALL
    SELECT 'dropoff', dolocationid, ingest_month FROM raw_trips
)
SELECT trip_end, locationid, count(*) AS row_count, min(ingest_month) AS first_month, max(ingest_month) AS last_month
FROM ends WHERE NOT EXISTS (SELECT 1 FROM zone_lookup WHERE zone_lookup.locationid = ends.locationid)
GROUP BY trip_end, locationid
