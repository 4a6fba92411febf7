WHERE locationid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY locationid ORDER BY borough NULLS LAST, zone_name NULLS LAST, service_zone NULLS LAST
) = 1
