"""Hashes for comparing records without shuffling or storing the full rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tidystar.functions.text import quoted


def record_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash skips nulls, so each column's null flag is hashed too."""
    hash_inputs = ", ".join(
        f"{quoted(name)}, isnull({quoted(name)})" for name in columns
    )
    return expr(f"xxhash64({seed}, {hash_inputs})")


def record_fingerprint(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return a fast 128-bit hash for distinct counts. The collision probability is about 10^-15 for 10^12 records."""
    return record_hash(columns, 1), record_hash(columns, 2)


def comparable_text_sql(name: str, data_type: str) -> str:
    """Return SQL for a canonical string, equal exactly when the values are. Adding zero normalizes -0.0 to 0.0."""
    return (
        f"string({quoted(name)} + 0D)"
        if data_type == "double"
        else f"string({quoted(name)})"
    )


def record_digest(column_types: Mapping[str, str]) -> Column:
    """Return the SHA-256 digest of the columns. Safe for deduplication because a source cannot craft a collision."""
    values = ", ".join(comparable_text_sql(*entry) for entry in column_types.items())
    return expr(f"unhex(sha2(to_json(array({values})), 256))")
