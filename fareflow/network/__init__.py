"""Graph analytics on taxi zones: PageRank, community detection and shortest travel times.

Trips are scanned once and aggregated to one edge per zone pair. The algorithms then iterate over
those edges with joins and aggregations, checkpointing periodically.
"""
