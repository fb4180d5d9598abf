"""Headline KPIs and their trends."""
