WITH {{silver}}
SELECT event_date, {{trip_metrics}} FROM silver GROUP BY event_date
