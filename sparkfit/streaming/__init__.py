"""Incremental Structured Streaming jobs that can restart without data loss or duplicates."""
