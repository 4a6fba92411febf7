csv_text AS (
    SELECT *, {{csv_fields}} AS fields FROM trip_csv_lines WHERE line_no > 1 AND trim(line_text, ' ') <> ''
),
-- Every field is tried as every type; a column then picks its own.
csv_values AS (
    SELECT *,
        list_transform(fields, lambda f: try_cast(regexp_extract(f, '^[+-]?\d+$') AS INTEGER)) AS ints,
        list_transform(fields, lambda f: try_cast(regexp_extract(f, '^[-+\d.eE]+$') AS DOUBLE)) AS numbers,
        list_transform(
            fields,
            lambda f: try_strptime(regexp_extract(f, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
        ) AS times
    FROM csv_text
),
csv_trips AS (
    SELECT file_name, line_no, line_text, fields,
        ints[1] AS vendorid, times[2] AS tpep_pickup_datetime, times[3] AS tpep_dropoff_datetime,
        ints[4] AS passenger_count, numbers[5] AS trip_distance, ints[6] AS ratecodeid,
        fields[7] AS store_and_fwd_flag, ints[8] AS pulocationid, ints[9] AS dolocationid,
        ints[10] AS payment_type, numbers[11] AS fare_amount, numbers[12] AS extra, numbers[13] AS mta_tax,
        numbers[14] AS tip_amount, numbers[15] AS tolls_amount, numbers[16] AS improvement_surcharge,
        numbers[17] AS total_amount, numbers[18] AS congestion_surcharge, numbers[19] AS airport_fee,
        ingest_month
    FROM csv_values
)
