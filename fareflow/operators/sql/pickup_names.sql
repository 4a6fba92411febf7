coalesce(borough, 'UNKNOWN') AS pu_borough,
coalesce(zone_name, 'UNKNOWN') AS pu_zone,
coalesce(service_zone, 'UNKNOWN') AS pu_service_zone
