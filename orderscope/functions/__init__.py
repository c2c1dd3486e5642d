"""Column expressions: timestamp parsing, day arithmetic, labels, bands, rounding."""
