"""Models trained on the Silver layer: fares, durations, tips, hourly demand, zone types and trip anomalies."""
