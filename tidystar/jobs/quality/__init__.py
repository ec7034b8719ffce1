"""Data quality checks and profiling across multiple feeds and models."""
