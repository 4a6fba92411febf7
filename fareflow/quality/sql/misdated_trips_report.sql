SELECT ingest_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
    date_diff('month', (ingest_month || '-01')::DATE, tpep_pickup_datetime::DATE)::INTEGER AS month_offset,
    count(*) AS row_count, min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
    count(*) / any_value(delivered) AS share_of_delivery
FROM (SELECT *, count(*) OVER (PARTITION BY ingest_month) AS delivered FROM raw_trips)
WHERE pickup_month <> ingest_month GROUP BY ALL
