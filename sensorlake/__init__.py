"""Spark jobs for an air-quality sensor network: ingest of landed broker messages,
calibration, activity and agreement reports, monitoring, feeds and streaming."""
