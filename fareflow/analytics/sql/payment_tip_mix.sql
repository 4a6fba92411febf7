WITH {{zoned_silver}}
SELECT ingest_month, pu_borough,
    count(*) FILTER (payment_type = 1) AS card_trips,
    count(*) FILTER (payment_type = 2) AS cash_trips,
    count(*) - card_trips - cash_trips AS other_trips,
    count(*) FILTER (can_tip AND tip_amount > 0) / nullif(count(*) FILTER (can_tip), 0) AS tipped_share,
    sum((tip_amount * 100)::BIGINT) FILTER (can_tip) / sum((fare_amount * 100)::BIGINT) FILTER (can_tip) AS tip_rate
FROM (SELECT *, payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL AS can_tip FROM zoned_silver)
GROUP BY ingest_month, pu_borough
