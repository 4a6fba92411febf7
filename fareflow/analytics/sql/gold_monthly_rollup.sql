WITH {{zoned_silver}},
totals AS (
    SELECT list_filter([ingest_month, pu_borough, pu_zone], lambda name: name IS NOT NULL) AS address, *
    FROM (
        SELECT ingest_month, pu_borough, pu_zone, count(*) AS trip_count, {{revenue}} AS total_amount,
            sum((trip_distance * 100)::BIGINT) / (100 * count(*)) AS avg_trip_distance
        FROM zoned_silver GROUP BY ROLLUP (ingest_month, pu_borough, pu_zone) HAVING count(*) > 0
    )
)
SELECT ['all', 'month', 'borough', 'zone'][len(child.address) + 1] AS grain, child.* EXCLUDE (address),
    child.trip_count / parent.trip_count AS share_of_parent
FROM totals child LEFT JOIN totals parent ON len(child.address) > 0 AND parent.address = array_pop_back(child.address)
