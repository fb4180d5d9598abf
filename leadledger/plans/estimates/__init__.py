"""Approximate aggregations (sketches) and statistical models."""
