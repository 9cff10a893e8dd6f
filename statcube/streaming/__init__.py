"""Incremental and streaming versions of the upsert and status jobs."""
