WITH {{silver}},
{{edition_zones}}
SELECT event_date, {{pickup_names}}, {{trip_metrics}}
FROM silver LEFT JOIN edition_zones
    ON pulocationid = locationid AND event_date >= valid_from AND event_date < coalesce(valid_to, DATE 'infinity')
GROUP BY ALL
