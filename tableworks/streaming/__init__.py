"""Structured Streaming jobs: file ingest with checkpoints, table follow, console
monitoring and current-state tables kept by upsert."""
