"""Column expression helpers. They take column names and build SQL strings to keep planning cheap on wide tables."""
