"""Structured Streaming ingestion of landed files, and the live views built on it."""
