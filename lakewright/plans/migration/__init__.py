"""Legacy table migration: schema changes, backfill, reconciliation and cutover."""
