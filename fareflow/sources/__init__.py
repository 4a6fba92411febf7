"""Readers and writers for landed files, the zone lookup and each layer's partitioned tables."""
