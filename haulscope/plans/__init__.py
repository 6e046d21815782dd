"""Batch jobs over the telemetry history and the CSV export."""
