"""Reusable DataFrame operators: versioning, merges, running aggregates, ranking, graphs."""
