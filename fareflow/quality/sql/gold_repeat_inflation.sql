WITH {{silver}},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {{trip_key}} ORDER BY total_amount DESC NULLS LAST) AS record_no
    FROM silver
)
SELECT event_date,
    count(*) AS trip_count,
    count(*) FILTER (record_no > 1) AS surplus_trips,
    {{revenue}} AS total_amount,
    sum(total_amount::DECIMAL(18, 2) * (record_no > 1)::INTEGER)::DOUBLE AS surplus_amount
FROM numbered
GROUP BY event_date
