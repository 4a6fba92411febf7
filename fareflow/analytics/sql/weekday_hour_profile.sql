WITH {{zoned_silver}},
weekdays AS (
    SELECT isodow(calendar_date)::INTEGER AS pickup_weekday, count(*) AS occurrences
    FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS calendar_date FROM silver)
    GROUP BY ALL
)
SELECT pu_borough, pickup_weekday, hour(tpep_pickup_datetime)::INTEGER AS pickup_hour, count(*) AS trip_count,
    count(*) / any_value(occurrences) AS trips_per_day,
    quantile_disc(trip_distance / (date_sub('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 36e8), 0.5)
        AS median_mph
FROM zoned_silver JOIN weekdays ON pickup_weekday = isodow(event_date) GROUP BY ALL
