"""Column expressions: periods, labels, numbers and request keys."""
