"""Streaming jobs: incremental silver ingest and the volume monitor."""
