"""Reports on Silver trips: revenue, demand, fares and fleet activity.

Trips are always pre-aggregated before a window function or a second aggregation, so window partition
size is bounded by the number of zones, dates or timestamps rather than by trip volume.
"""
