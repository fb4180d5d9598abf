"""Snapshots, restatements and backfills."""
