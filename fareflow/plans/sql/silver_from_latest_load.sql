WITH {{latest_delivery}}
SELECT tpep_pickup_datetime::DATE AS event_date, count(*) AS trip_count, {{revenue}} AS total_amount
FROM latest_delivery
WHERE {{is_clean}}
GROUP BY ALL
