"""Audits that explain what a check or metric excludes."""
