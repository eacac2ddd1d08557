"""Structured Streaming jobs: de-duplicating ingest, keyed upserts, scoring."""
