"""Incremental and streaming maintenance of the fact table and its reports."""
