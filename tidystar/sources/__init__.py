"""Readers and writers: CSV zones, Parquet tables, the table store and JDBC."""
