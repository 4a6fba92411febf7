revised_zones AS (
    SELECT * FROM (
        SELECT try_cast(regexp_extract(fields[1], '^ *[+-]?\d+ *$') AS INTEGER) AS locationid,
            fields[2] AS borough, fields[3] AS zone_name, fields[4] AS service_zone
        FROM (SELECT {{csv_fields}} AS fields FROM zone_csv_lines WHERE line_no > 1)
    ) {{one_row_per_zone}}
)
