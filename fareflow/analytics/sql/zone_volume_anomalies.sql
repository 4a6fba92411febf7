WITH {{silver}},
grid AS (
    SELECT pulocationid,
        unnest((SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY) FROM silver))::DATE
            AS event_date
    FROM (SELECT DISTINCT pulocationid FROM silver WHERE pulocationid IS NOT NULL)
),
counts AS (
    SELECT pulocationid, event_date, count(ingest_month) AS trip_count
    FROM grid LEFT JOIN silver USING (pulocationid, event_date) GROUP BY ALL
),
expected AS (
    SELECT *, sum(trip_count) OVER earlier / 4 AS expected_trips
    FROM counts
    WINDOW earlier AS (
        PARTITION BY pulocationid, isodow(event_date) ORDER BY event_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 4
)
SELECT *, (trip_count - expected_trips) / sqrt(expected_trips + 1) AS score FROM expected WHERE abs(score) >= 3
