"""Streaming jobs: rankings kept current while ratings arrive."""
