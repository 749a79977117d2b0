"""Batch jobs over the telemetry, census and training tables."""
