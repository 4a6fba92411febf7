SELECT *, {{rejection}} AS reject_reason FROM raw_trips WHERE reject_reason IS NOT NULL
