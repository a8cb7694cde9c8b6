"""Incremental and streaming jobs: file ingestion with rules and an event log, streaming
de-duplication and exact counts, event-log metrics, watermarked windows, bronze/silver/gold refresh."""
