"""Infer a string column's type from all of its values in a single aggregation."""

from tidystar.functions.convert import (
    DECIMAL_PATTERN,
    BOOLEAN_PATTERN,
    INTEGER_PATTERN,
    matches_sql,
)

# Compatible types are encoded as a bitmask so they can be aggregated across rows or files with `bit_and`.
_LONG, _DOUBLE, _BOOLEAN = 1, 2, 4


def compatible_types_sql(value: str) -> str:
    """Return SQL for the bitmask of types a string can be cast to, or null for null input. Dates remain strings."""
    is_long = f"{matches_sql(value, INTEGER_PATTERN)} AND try_cast({value} AS bigint) IS NOT NULL"
    return f"""CASE
        WHEN {value} IS NULL THEN NULL
        WHEN {matches_sql(value, DECIMAL_PATTERN)} THEN if({is_long}, {_LONG | _DOUBLE}, {_DOUBLE})
        WHEN {matches_sql(value, BOOLEAN_PATTERN)} THEN {_BOOLEAN}
        ELSE 0 END"""


def narrowest_type_sql(type_mask: str) -> str:
    """Return SQL for the first of ``long``, ``double`` and ``boolean`` set in the bitmask, defaulting to ``string``."""
    return f"""CASE
        WHEN ({type_mask} & {_LONG}) > 0 THEN 'long'
        WHEN ({type_mask} & {_DOUBLE}) > 0 THEN 'double'
        WHEN ({type_mask} & {_BOOLEAN}) > 0 THEN 'boolean'
        ELSE 'string' END"""
