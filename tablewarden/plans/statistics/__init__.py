"""Exact and approximate statistics for the published tables."""
