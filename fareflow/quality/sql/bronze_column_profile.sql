WITH cells AS (
    SELECT ingest_month, column_name, cell,
        CASE WHEN column_name NOT IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime', 'store_and_fwd_flag')
            THEN cell::DOUBLE END AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingest_month))))
)
SELECT ingest_month, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    if(count(number) > 0, count(DISTINCT number), count(DISTINCT cell)) AS distinct_count,
    min(number) AS min_value, max(number) AS max_value
FROM cells GROUP BY ingest_month, column_name
