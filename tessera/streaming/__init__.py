"""Structured Streaming jobs: event ingest, live statistics, pair maintenance and refreshes."""
