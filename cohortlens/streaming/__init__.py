"""Continuous ingestion and incremental upkeep of report tables with Structured Streaming."""
