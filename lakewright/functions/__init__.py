"""Row-level column expressions that never raise on malformed values."""
