"""Structured Streaming jobs. Each resumes from its checkpoint directory without data loss or duplicates."""
