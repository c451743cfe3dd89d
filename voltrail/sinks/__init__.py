"""Idempotent sinks: replaying a micro-batch does not produce duplicates."""
