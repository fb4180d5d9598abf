"""Transformations from staged rows to the attributed fact table."""
