"""Structured Streaming jobs that incrementally update a store with exactly-once semantics."""
