WITH {{silver}},
{{reissued_silver}},
winners AS (
    SELECT *, [total_amount, tip_amount, fare_amount, trip_distance] AS amounts
    FROM (SELECT *, false AS is_new FROM silver UNION ALL SELECT *, true FROM reissued_silver)
    QUALIFY row_number() OVER (PARTITION BY is_new, {{trip_key}} ORDER BY {{best_version_first}}) = 1
)
SELECT {{trip_key}}, trip_distance, fare_amount, tip_amount, total_amount,
    CASE
        WHEN NOT is_new THEN 'unchanged'
        WHEN lead(is_new) OVER newest_first IS NULL THEN 'inserted'
        WHEN lead(amounts) OVER newest_first IS DISTINCT FROM amounts THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM winners
WINDOW newest_first AS (PARTITION BY {{trip_key}} ORDER BY is_new DESC)
QUALIFY row_number() OVER newest_first = 1
