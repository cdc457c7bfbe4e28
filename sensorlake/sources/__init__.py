"""Readers of stored tables and published CSV files, and idempotent writers."""
