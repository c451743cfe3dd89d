"""Batch and streaming sources, read with explicit schemas."""
