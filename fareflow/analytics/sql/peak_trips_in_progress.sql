WITH {{silver}},
midnights AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS midnight FROM silver
),
changes AS (
    SELECT tpep_pickup_datetime AS instant, 1 AS step FROM silver
    UNION ALL SELECT tpep_dropoff_datetime, -1 FROM silver
    UNION ALL SELECT midnight, 0 FROM midnights
),
peaks AS (
    SELECT * FROM (SELECT instant, (sum(step) OVER (ORDER BY instant))::BIGINT AS under_way FROM changes)
    QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY under_way DESC, instant) = 1
)
SELECT midnight::DATE AS event_date, under_way AS peak_trips, instant AS peak_at,
    (SELECT count(*) FROM silver WHERE tpep_pickup_datetime < midnight AND tpep_dropoff_datetime > midnight)
        AS carried_over
FROM midnights JOIN peaks ON instant::DATE = midnight::DATE
