"""Aggregations and allocations used to build the output tables."""
