silver AS (SELECT *, {{derived_columns}} FROM raw_trips WHERE {{is_clean}})
