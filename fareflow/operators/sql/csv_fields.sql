list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
    lambda field: nullif(if(field LIKE '"%', replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"'), field), '')
)
