latest_delivery AS (
    SELECT * FROM raw_trips WHERE ingest_month NOT IN (SELECT ingest_month FROM raw_trips_reissued)
    UNION ALL
    SELECT * FROM raw_trips_reissued
)
