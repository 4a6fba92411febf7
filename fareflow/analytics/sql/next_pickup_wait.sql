WITH {{silver}},
waits AS (
    SELECT ended.dolocationid, hour(ended.tpep_dropoff_datetime)::INTEGER AS dropoff_hour,
        date_sub('microsecond', ended.tpep_dropoff_datetime, started.tpep_pickup_datetime) / 1e6 AS waited
    FROM silver ended ASOF LEFT JOIN silver started
        ON ended.dolocationid = started.pulocationid AND ended.tpep_dropoff_datetime <= started.tpep_pickup_datetime
    WHERE ended.dolocationid IS NOT NULL
)
SELECT dolocationid, dropoff_hour, count(*) AS dropoffs, count(*) FILTER (waited <= 3600) AS followed,
    avg(waited) FILTER (waited <= 3600) AS avg_wait_seconds
FROM waits GROUP BY ALL
