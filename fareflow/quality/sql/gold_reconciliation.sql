WITH {{silver}},
{{latest_delivery}},
gold AS (SELECT event_date, count(*) AS trips, {{revenue}} AS amount FROM silver GROUP BY event_date),
actual AS (
    SELECT tpep_pickup_datetime::DATE AS event_date, count(*) AS trips, {{revenue}} AS amount
    FROM (SELECT * FROM latest_delivery UNION ALL BY NAME SELECT * FROM raw_trips_new)
    WHERE {{is_clean}} GROUP BY event_date
)
SELECT event_date, coalesce(actual.trips, 0) AS silver_trips, coalesce(gold.trips, 0) AS gold_trips,
    actual.amount AS silver_amount, gold.amount AS gold_amount,
    CASE
        WHEN gold_trips = 0 THEN 'missing'
        WHEN silver_trips = 0 THEN 'orphan'
        WHEN silver_trips <> gold_trips OR silver_amount IS DISTINCT FROM gold_amount THEN 'stale'
        ELSE 'ok'
    END AS status
FROM actual FULL JOIN gold USING (event_date)
