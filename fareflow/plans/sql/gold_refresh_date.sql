WITH {{silver}},
{{reissued_silver}},
fresh AS (SELECT * FROM reissued_silver WHERE event_date = DATE '2024-02-14'),
published AS (
    SELECT * FROM silver WHERE event_date NOT IN (SELECT event_date FROM fresh) UNION ALL SELECT * FROM fresh
)
SELECT event_date, {{trip_metrics}} FROM published GROUP BY event_date
