"""Readers and writers for the raw marketplace feeds and the outputs."""
