"""Incremental models and daily snapshots."""
