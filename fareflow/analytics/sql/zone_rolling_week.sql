WITH {{silver}},
days AS (
    SELECT pulocationid, event_date, count(*) AS trip_count, coalesce(sum(total_amount::DECIMAL(18, 2)), 0) AS amount
    FROM silver WHERE pulocationid IS NOT NULL GROUP BY ALL
)
SELECT pulocationid, event_date, trip_count,
    (sum(trip_count) OVER last_week)::BIGINT AS trips_7d, (sum(amount) OVER last_week)::DOUBLE AS amount_7d,
    (sum(trip_count) OVER this_month)::BIGINT AS trips_month_to_date,
    (sum(amount) OVER this_month)::DOUBLE AS amount_month_to_date
FROM days
WINDOW last_week AS (PARTITION BY pulocationid ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING),
    this_month AS (PARTITION BY pulocationid, last_day(event_date) ORDER BY event_date)
