WITH {{zoned_silver}}
SELECT {{trip_key}}, trip_distance, total_amount, pu_borough, pu_zone, pu_service_zone,
    coalesce(borough, 'UNKNOWN') AS do_borough,
    coalesce(zone_name, 'UNKNOWN') AS do_zone,
    coalesce(service_zone, 'UNKNOWN') AS do_service_zone
FROM zoned_silver LEFT JOIN zones ON dolocationid = locationid
