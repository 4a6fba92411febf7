WITH {{zoned_silver}},
totals AS (
    SELECT event_date, pu_borough, pu_zone, count(*) AS trip_count, coalesce({{revenue}}, 0) AS total_amount
    FROM zoned_silver GROUP BY ALL
)
SELECT event_date, pu_borough,
    (row_number() OVER (PARTITION BY event_date, pu_borough ORDER BY total_amount DESC, pu_zone))::INTEGER AS place,
    pu_zone, trip_count, total_amount,
    trip_count / sum(trip_count) OVER (PARTITION BY event_date, pu_borough) AS trip_share
FROM totals QUALIFY place <= 3
