"""Column expressions: cleaning, parsing, labels, geometry and statistics."""
