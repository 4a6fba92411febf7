WITH {{zoned_silver}}
SELECT event_date, pu_borough, {{trip_metrics}} FROM zoned_silver GROUP BY event_date, pu_borough
