WITH {{latest_delivery}},
delivered AS (SELECT * FROM latest_delivery UNION ALL BY NAME SELECT * FROM raw_trips_new),
trips AS (SELECT *, {{derived_columns}} FROM delivered WHERE {{is_clean}})
SELECT event_date, {{trip_metrics}} FROM trips GROUP BY event_date
