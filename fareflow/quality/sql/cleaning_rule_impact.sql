WITH judged AS (
    SELECT ingest_month, total_amount, list_filter([
        CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup' END,
        CASE WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff' END,
        CASE WHEN trip_distance > 0 THEN NULL ELSE 'bad_distance' END,
        CASE WHEN fare_amount >= 0 THEN NULL ELSE 'bad_fare' END,
        CASE WHEN strftime(tpep_pickup_datetime, '%Y-%m') = ingest_month THEN NULL ELSE 'wrong_month' END,
        CASE WHEN tpep_dropoff_datetime >= tpep_pickup_datetime + INTERVAL 1 MINUTE THEN NULL ELSE 'short_duration' END
    ], lambda fault: fault IS NOT NULL) AS faults
    FROM raw_trips
),
per_rule AS (
    SELECT *,
        unnest(['null_pickup', 'null_dropoff', 'bad_distance', 'bad_fare', 'wrong_month', 'short_duration'])
            AS rule_name
    FROM judged
)
SELECT ingest_month, rule_name,
    count(*) AS checked_rows,
    count(*) FILTER (list_contains(faults, rule_name)) AS failing_rows,
    count(*) FILTER (faults = [rule_name]) AS sole_cause_rows,
    (sum(total_amount::DECIMAL(18, 2)) FILTER (faults = [rule_name]))::DOUBLE AS sole_cause_amount
FROM per_rule
GROUP BY ALL
