WITH gaps AS (
    SELECT ingest_month, vendorid,
        total_amount::DECIMAL(18, 2) - coalesce(list_sum([
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
            airport_fee
        ]::DECIMAL(18, 2)[]), 0) AS gap
    FROM raw_trips WHERE total_amount IS NOT NULL
)
SELECT ingest_month, vendorid, count(*) AS row_count, count(*) FILTER (gap <> 0) AS mismatched_rows,
    sum(gap)::DOUBLE AS net_gap, (first(gap ORDER BY frequency DESC, gap) FILTER (gap <> 0))::DOUBLE AS commonest_gap
FROM (SELECT *, count(*) OVER (PARTITION BY ingest_month, vendorid, gap) AS frequency FROM gaps)
GROUP BY ingest_month, vendorid
