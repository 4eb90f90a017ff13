"""Structured Streaming jobs: ingestion, scoring and live counts."""
