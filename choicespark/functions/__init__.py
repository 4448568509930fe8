"""Column expressions: ranked lists, coarse alternatives, distances and numeric helpers."""
