"""Structured Streaming jobs: ingest, per-second counts, stateful histogram and sketch,
and runs bounded by an item threshold."""
