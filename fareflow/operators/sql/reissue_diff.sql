WITH both_deliveries AS (
    SELECT *, false AS is_new FROM raw_trips WHERE ingest_month IN (SELECT ingest_month FROM raw_trips_reissued)
    UNION ALL
    SELECT *, true FROM raw_trips_reissued
),
copies AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
    FROM both_deliveries GROUP BY ALL
)
SELECT *, CASE WHEN old_copies = 0 THEN 'added' WHEN new_copies = 0 THEN 'removed' ELSE 'recounted' END AS change_kind
FROM copies WHERE old_copies <> new_copies
