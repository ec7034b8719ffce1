"""Dimension tables of distinct values with consecutive surrogate keys."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from tidystar.functions.codes import decode
from tidystar.functions.text import normalize_name, quoted
from tidystar.models.spec import Table
from tidystar.operators.columns import conform_to_schema
from tidystar.operators.joins import join_dimension
from tidystar.operators.ordering import number_rows
from tidystar.sources.store import Transaction


def _first_seen(
    rows: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    return rows.groupBy(*map(quoted, columns)).agg(F.min(sort_key).alias("_first_seen"))


def _assign_surrogate_keys(members: DataFrame, id_column: str, after: int) -> DataFrame:
    value_columns = [quoted(name) for name in members.columns if name != "_first_seen"]
    return number_rows(members, ["_first_seen"], id_column, after).select(
        quoted(id_column), *value_columns
    )


def derive_dimension(
    rows: DataFrame, columns: Sequence[str], order_by: Sequence[str], id_column: str
) -> DataFrame:
    """Return the distinct values of ``columns``, including null, numbered from 1 in order of first appearance."""
    return _assign_surrogate_keys(
        _first_seen(rows, columns, order_by), id_column, after=0
    )


def _append_members(
    tx: Transaction, table: Table, members: DataFrame, attributes: Mapping[str, Column]
) -> None:
    """Append new members with ids following the latest id. Usually there are none, and no file is written."""
    numbered = _assign_surrogate_keys(
        members, table.primary_key[0], tx.latest_id(table)
    )
    if tx.is_unwritten(table) or not numbered.isEmpty():
        tx.append(
            table, conform_to_schema(numbered.withColumns(dict(attributes)), table)
        )


def extend_dimension(
    tx: Transaction,
    table: Table,
    rows: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    **attributes: Column,
) -> None:
    """Insert the values in ``rows`` that are missing from a stored dimension, with their derived ``attributes``."""
    incoming = _first_seen(rows, columns, order_by)
    existing = tx.read(table).select(*columns)
    _append_members(
        tx,
        table,
        join_dimension(
            incoming, existing, columns, how="anti", null_safe=True, spread_by=None
        ),
        attributes,
    )


def static_dimension_id(column: str, members: Iterable[str]) -> Column:
    """Return the 1-based id of a value in a static dimension, or null if the value is not a member."""
    return decode(
        quoted(column),
        {member: member_id for member_id, member in enumerate(members, 1)},
    ).cast("bigint")


def attach_name_ids(
    rows: DataFrame,
    name_column: str,
    lookup: DataFrame,
    spread_by: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Add each row's id from ``lookup``, whose first two columns are the id and the name.

    Matching ignores case and trailing spaces. Duplicate names in ``lookup`` resolve to the smallest id.
    """
    id_column, lookup_name_column = lookup.columns[:2]
    ids = lookup.groupBy(normalize_name(lookup_name_column).alias("_name")).agg(
        F.min(id_column).alias(id_column)
    )
    keyed = rows.withColumn("_name", normalize_name(name_column))
    return join_dimension(keyed, ids, "_name", how=how, spread_by=spread_by).drop(
        "_name"
    )


def insert_missing_names(
    tx: Transaction, table: Table, rows: DataFrame, name_column: str, order_by: str
) -> None:
    """Insert new names from ``rows`` into an (id, name) lookup table, keeping their first-seen spelling and order."""
    lookup_name_column = table.columns[1]
    incoming = rows.groupBy(normalize_name(name_column).alias("_name")).agg(
        min_by(name_column, order_by).alias(lookup_name_column),
        F.min(order_by).alias("_first_seen"),
    )
    missing = incoming.join(
        tx.read(table).select(normalize_name(lookup_name_column).alias("_name")),
        "_name",
        "anti",
    )
    _append_members(tx, table, missing.drop("_name"), {})
