WITH {{silver}},
{{reissued_silver}},
{{zones}},
fresh AS (SELECT * FROM reissued_silver WHERE event_date BETWEEN DATE '2024-02-12' AND DATE '2024-02-25'),
published AS (
    SELECT * FROM silver WHERE event_date NOT IN (SELECT event_date FROM fresh) UNION ALL SELECT * FROM fresh
)
SELECT event_date, {{pickup_names}}, {{trip_metrics}}
FROM published LEFT JOIN zones ON pulocationid = locationid GROUP BY ALL
