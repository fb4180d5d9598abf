"""Drilldowns, week-over-week changes and exception reports."""
