"""Structured Streaming jobs: report ingestion and running aggregates."""
