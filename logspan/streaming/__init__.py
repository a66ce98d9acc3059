"""Structured Streaming jobs: running report totals, continuous ingestion, and the log generator stream."""
