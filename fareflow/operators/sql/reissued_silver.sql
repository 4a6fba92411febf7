reissued_silver AS (SELECT *, {{derived_columns}} FROM raw_trips_reissued WHERE {{is_clean}})
