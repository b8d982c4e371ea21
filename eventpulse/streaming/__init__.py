"""Structured Streaming versions of the slot, daily, alert and ingest jobs."""
