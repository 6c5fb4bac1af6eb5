"""Structured Streaming versions of ingestion, validation and reconciliation."""
