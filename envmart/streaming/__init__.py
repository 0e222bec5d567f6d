"""Structured Streaming ingest of hourly feeds with exactly-once merges."""

__all__ = []
