"""Streaming queries that process all available files and return the stored result."""
