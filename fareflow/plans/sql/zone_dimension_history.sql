WITH {{edition_zones}},
-- Within a run, the number of the edition and the number of times that the names have occurred grow in step.
runs AS (
    SELECT locationid, borough, zone_name, service_zone, min(valid_from) AS valid_from,
        if(count(valid_to) = count(*), max(valid_to), NULL) AS valid_to
    FROM (
        SELECT *, edition_no - row_number() OVER (
            PARTITION BY locationid, borough, zone_name, service_zone ORDER BY valid_from
        ) AS run
        FROM edition_zones
    )
    GROUP BY locationid, borough, zone_name, service_zone, run
)
SELECT locationid, (row_number() OVER (PARTITION BY locationid ORDER BY valid_from))::INTEGER AS version_no,
    * EXCLUDE (locationid)
FROM runs
