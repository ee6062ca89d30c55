"""Reusable, source-agnostic operations on DataFrames and stored tables."""
