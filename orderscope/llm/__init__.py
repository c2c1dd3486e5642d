"""Preparation of language-model training data: counting, cleaning,
deduplicating, mixing, packing and formatting text at corpus scale."""
