"""Whole jobs over a folder of stored telemetry tables."""
