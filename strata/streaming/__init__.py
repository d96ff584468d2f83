"""Structured Streaming ingestion into append-only bronze tables."""
