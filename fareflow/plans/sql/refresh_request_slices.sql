WITH {{silver}},
asked AS (
    SELECT request_id,
        CASE
            WHEN event_date <> '' THEN ['date', event_date, event_date]
            WHEN start_date <> '' AND end_date <> '' THEN ['range', start_date, end_date]
            WHEN ingest_month <> '' THEN ['month', ingest_month || '-01', ingest_month || '-01']
            ELSE ['all', '0001-01-01', '9999-12-31']
        END AS choice,
        list_transform(choice, lambda text: try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE)) AS dates
    FROM refresh_requests
),
slices AS (
    SELECT request_id, if(dates[2] IS NULL OR dates[3] IS NULL, 'invalid', choice[1]) AS slice_mode,
        dates[2] AS first_date, if(choice[1] = 'month', last_day(dates[3]), dates[3]) AS last_date
    FROM asked
)
SELECT request_id, slice_mode, count(DISTINCT event_date) AS day_count, count(event_date) AS trip_count,
    {{revenue}} AS total_amount
FROM slices LEFT JOIN silver ON event_date BETWEEN first_date AND last_date
GROUP BY request_id, slice_mode
