"""Structured Streaming runners: incremental ingestion and continuously maintained results."""
