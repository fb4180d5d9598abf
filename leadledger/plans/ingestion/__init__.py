"""Ingestion of raw responses and sheets into staging tables."""
