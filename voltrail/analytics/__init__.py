"""Batch reports on availability, movement, batteries, data quality and text."""
