"""Structured Streaming ingestion of the export."""
