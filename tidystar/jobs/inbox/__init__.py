"""Ingestion of CSV files with arbitrary schemas, delivered as one file per row of an inbox table."""
