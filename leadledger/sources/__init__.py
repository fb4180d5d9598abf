"""Readers that turn input tables, raw API responses and CSV sheets into typed rows."""
