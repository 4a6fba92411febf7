WITH {{silver}},
{{zones}},
{{revised_zones}},
changed AS (
    SELECT locationid FROM (FROM zones EXCEPT FROM revised_zones)
    UNION
    SELECT locationid FROM (FROM revised_zones EXCEPT FROM zones)
)
SELECT changed.locationid,
    CASE WHEN earlier.locationid IS NULL THEN 'added'
         WHEN later.locationid IS NULL THEN 'left_out'
         WHEN earlier.borough IS DISTINCT FROM later.borough THEN 'moved'
         ELSE 'renamed' END AS change_kind,
    earlier.borough AS old_borough, earlier.zone_name AS old_zone_name, earlier.service_zone AS old_service_zone,
    later.borough AS new_borough, later.zone_name AS new_zone_name, later.service_zone AS new_service_zone,
    count(pulocationid) AS trip_count,
    {{revenue}} AS total_amount
FROM changed
LEFT JOIN zones AS earlier ON earlier.locationid = changed.locationid
LEFT JOIN revised_zones AS later ON later.locationid = changed.locationid
LEFT JOIN silver ON pulocationid = changed.locationid
GROUP BY ALL
