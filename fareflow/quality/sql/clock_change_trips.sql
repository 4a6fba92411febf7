WITH trips AS (
    SELECT row_number() OVER () AS row_no, vendorid::BIGINT AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
        pulocationid::BIGINT AS pulocationid, dolocationid::BIGINT AS dolocationid, trip_distance, fare_amount, ingest_month
    FROM (
        FROM raw_trips UNION ALL BY NAME FROM raw_trips_old
        UNION ALL BY NAME FROM raw_trips_new UNION ALL BY NAME FROM raw_trips_clock
    )
),
-- The city is five or six hours behind UTC. A time means each of the two instants at which its clocks showed it.
instants AS (
    SELECT shown, shown + to_hours(behind) AS utc
    FROM (SELECT DISTINCT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS shown FROM trips), range(5, 7) r(behind)
    WHERE timezone('America/Chicago', timezone('UTC', shown + to_hours(behind))) = shown
),
timed AS (
    SELECT trips.*, epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS wall,
        min(epoch_us(ended.utc) - epoch_us(begun.utc)) AS elapsed
    FROM trips
    JOIN instants begun ON begun.shown = tpep_pickup_datetime
    JOIN instants ended ON ended.shown = tpep_dropoff_datetime AND ended.utc >= begun.utc
    GROUP BY ALL
)
SELECT * EXCLUDE (row_no, wall, elapsed), if(elapsed < wall, 'forward', 'back') AS clock_change,
    wall // 60000000 AS wall_minutes, elapsed // 60000000 AS true_minutes
FROM timed WHERE elapsed <> wall
