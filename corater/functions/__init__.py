"""Column expressions for parsing, rounding, similarity measures and small-matrix linear algebra."""
