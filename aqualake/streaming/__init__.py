"""Structured Streaming versions of the API ingestion and monitoring."""
