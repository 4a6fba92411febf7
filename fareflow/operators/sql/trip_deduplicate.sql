WITH {{silver}}
SELECT {{trip_key}}, trip_distance, fare_amount, tip_amount, total_amount,
    count(*) OVER trip AS copies,
    count(DISTINCT [total_amount, tip_amount, fare_amount, trip_distance]) OVER trip AS versions
FROM silver
WINDOW trip AS (PARTITION BY {{trip_key}})
QUALIFY row_number() OVER (PARTITION BY {{trip_key}} ORDER BY {{best_version_first}}) = 1
