"""Persisted tables that are updated one batch at a time, with exactly-once semantics."""
