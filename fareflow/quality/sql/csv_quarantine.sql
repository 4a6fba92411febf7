WITH {{csv_trips}},
cells AS (
    SELECT file_name, line_no, ingest_month, line_text, fields,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (file_name, line_no, ingest_month, line_text, fields)))) AS trip
    FROM csv_trips
),
judged AS (
    SELECT file_name, line_no, ingest_month, line_text, len(fields)::INTEGER AS field_count,
        list_filter(
            json_keys(trip), lambda name, place: fields[place] IS NOT NULL AND json_extract_string(trip, name) IS NULL
        )[1] AS first_unreadable
    FROM cells
)
SELECT * EXCLUDE (first_unreadable),
    CASE WHEN field_count < 19 THEN 'too_few_fields' WHEN field_count > 19 THEN 'too_many_fields' ELSE 'bad_value' END
        AS reject_reason,
    if(field_count = 19, first_unreadable, NULL) AS bad_column
FROM judged WHERE field_count <> 19 OR first_unreadable IS NOT NULL
