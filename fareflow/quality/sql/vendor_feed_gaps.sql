WITH {{silver}},
steps AS (
    SELECT vendorid, lag(tpep_pickup_datetime) OVER (PARTITION BY vendorid ORDER BY tpep_pickup_datetime) AS gap_start,
        tpep_pickup_datetime AS gap_end
    FROM silver WHERE vendorid IS NOT NULL
)
SELECT *, date_sub('minute', gap_start, gap_end) AS gap_minutes FROM steps WHERE gap_end > gap_start + INTERVAL 2 HOUR
