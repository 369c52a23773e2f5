"""Structured Streaming jobs: exactly-once file ingest and running outcome counts."""
