editions AS (
    SELECT valid_from, lead(valid_from) OVER in_order AS valid_to, row_number() OVER in_order AS edition_no
    FROM (SELECT DISTINCT valid_from FROM zone_editions WHERE valid_from IS NOT NULL)
    WINDOW in_order AS (ORDER BY valid_from)
),
edition_zones AS (
    SELECT * FROM zone_editions JOIN editions USING (valid_from)
    WHERE locationid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY valid_from, locationid ORDER BY borough NULLS LAST, zone_name NULLS LAST, service_zone NULLS LAST
    ) = 1
)
