"""Streaming jobs: relaying topics, windowed analytics and keyed state."""
