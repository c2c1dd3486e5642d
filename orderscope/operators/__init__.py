"""Reusable DataFrame operators: exact distributed ranking, summaries, lookups."""
