"""Structured Streaming ingestion of landed sale files."""
