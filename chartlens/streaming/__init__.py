"""Structured Streaming jobs: chart ingest and live feed snapshots."""
