"""Column expressions: labels, amounts, numbers, time zones, vectors and JSON."""
