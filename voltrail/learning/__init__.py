"""Machine learning models trained on telemetry data."""
