zones AS (SELECT * FROM zone_lookup {{one_row_per_zone}})
