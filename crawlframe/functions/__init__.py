"""Column expressions: URL tests and repair, value cleaning, candidate reductions."""
