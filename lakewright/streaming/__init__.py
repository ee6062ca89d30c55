"""Structured Streaming building blocks: running streams, idempotent sinks, windows and state."""
