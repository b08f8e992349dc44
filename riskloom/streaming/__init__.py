"""Structured Streaming jobs: change-feed dedup, upsert, hourly counts, default share, CSV ingest."""
