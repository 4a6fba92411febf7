total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, fare_amount DESC, trip_distance DESC
