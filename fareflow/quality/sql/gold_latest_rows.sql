WITH {{zoned_silver}}
(
    SELECT 'zone' AS gold_table, event_date, pu_borough, pu_zone, pu_service_zone, {{trip_metrics}}
    FROM zoned_silver GROUP BY ALL ORDER BY event_date DESC, pu_borough, pu_zone, pu_service_zone LIMIT 20
)
UNION ALL BY NAME
(SELECT 'daily' AS gold_table, event_date, {{trip_metrics}} FROM silver GROUP BY ALL ORDER BY event_date DESC LIMIT 20)
