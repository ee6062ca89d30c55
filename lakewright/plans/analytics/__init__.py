"""Analytical queries, lookups and key profiling."""
