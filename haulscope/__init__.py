"""Batch and streaming analytics for freight-fleet telemetry, on Apache Spark."""

__version__ = "0.1.0"
