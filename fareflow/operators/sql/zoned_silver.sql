{{silver}},
{{zones}},
zoned_silver AS (SELECT silver.*, {{pickup_names}} FROM silver LEFT JOIN zones ON pulocationid = locationid)
