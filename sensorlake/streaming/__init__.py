"""Structured Streaming jobs: checkpointed ingest, live dedupe, windowed
aggregates that keep late rows, stale-device alerts, forwarding and traffic."""
