"""Batch jobs that run several analyses and write their results."""
