"""Structured Streaming jobs: trackers, windowed counts, deduplication and upserts."""
