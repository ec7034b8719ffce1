"""Pre-load data quality checks that find rows violating the models' constraints."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, isnotnull, isnull, lit, when

from tidystar.functions import geo
from tidystar.functions.codes import decode
from tidystar.functions.text import (
    sql_literals,
    normalize_code,
    normalize_name,
    missing_to_null_sql,
    text_length_sql,
)
from tidystar.models.spec import Table
from tidystar.operators import rules
from tidystar.operators.columns import union_all
from tidystar.operators.constraints import orphan_keys
from tidystar.operators.joins import join_dimension
from tidystar.plans.workspace import materialize


def find_missing_required_values(df: DataFrame, feed: Table) -> DataFrame:
    """Return one row for each null value in a required column."""
    not_null_rules = [
        rules.not_null(field.name)
        for field in feed.pick(*feed.data_columns)
        if field.required
    ]
    violations = rules.violations(df, not_null_rules, keep=["row_id", "batch_date"])
    return violations.select(
        lit(feed.name).alias("table_name"),
        "row_id",
        "column_name",
        "batch_date",
        "error_code",
    )


def find_width_violations(df: DataFrame, feed: Table) -> DataFrame:
    """Return one row for each string value that exceeds its column's declared width."""
    widths = {field.name: field.width for field in feed.fields if field.width}
    return rules.violations(df, rules.width_rules(feed.fields), keep=["row_id"]).select(
        lit(feed.name).alias("table_name"),
        "row_id",
        "column_name",
        expr(text_length_sql("bad_value")).alias("text_length"),
        decode("column_name", widths).alias("declared_width"),
    )


def find_duplicate_keys(
    df: DataFrame, feed: Table, key_columns: Sequence[str], is_primary: bool
) -> DataFrame:
    """Return every row with a duplicate key, along with that key's row count and first ``row_id``.

    String keys ignore case and trailing spaces. A unique key treats null as a value, so a single null is allowed;
    for a primary key, every null is reported as ``null_key``.
    """
    key_exprs = (
        normalize_name(name).alias(name) if feed.types[name] == "string" else name
        for name in key_columns
    )
    keyed_df = df.select(lit(feed.name).alias("table_name"), "row_id", *key_exprs)
    has_null_pk = expr(
        " OR ".join(f"{name} IS NULL" for name in key_columns)
        if is_primary
        else "false"
    )
    duplicate_keys = materialize(
        keyed_df.filter(~has_null_pk)
        .groupBy(*key_columns)
        .agg(count("*").alias("rows_with_key"), F.min("row_id").alias("first_row_id"))
        .filter("rows_with_key > 1")
    )
    joined_df = join_dimension(
        keyed_df, duplicate_keys, key_columns, null_safe=True, spread_by="row_id"
    )
    violation_type = when(has_null_pk, "null_key").when(
        isnotnull("rows_with_key"), "duplicate_key"
    )
    violations = joined_df.withColumn("problem", violation_type).filter(
        "problem IS NOT NULL"
    )
    return violations.select(
        "table_name", "row_id", "problem", "rows_with_key", "first_row_id"
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """For each ``(child table, column, parent table)``, return the foreign key values missing from the parent."""
    return union_all(
        orphan_keys(tables[child], tables[parent], column).selectExpr(
            f"'{child}' AS child_table",
            f"'{column}' AS child_column",
            f"{column} AS key_value",
            f"'{parent}' AS parent_table",
            "child_rows",
        )
        for child, column, parent in foreign_keys
    )


def find_unmapped_values(
    df: DataFrame, code_lists: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Find values that a code list lookup would silently map to null, with any match found after normalization."""
    stack_args = ", ".join(
        f"'{name}', if({name} IN ({sql_literals(values)}), NULL, {missing_to_null_sql(name)})"
        for name, values in code_lists.items()
    )
    normalized_lookup = {
        f"{name}:{value.lower()}": value
        for name, values in code_lists.items()
        for value in values
    }
    return (
        df.selectExpr(
            "row_id",
            f"stack({len(code_lists)}, {stack_args}) AS (column_name, raw_value)",
        )
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
        .withColumn(
            "near_match",
            decode(
                concat_ws(":", "column_name", normalize_code("raw_value")),
                normalized_lookup,
            ),
        )
    )


def summarize_coordinate_quality(
    df: DataFrame, feed: Table, latitude: str, longitude: str
) -> DataFrame:
    """Count rows per batch whose coordinates are usable, missing, the placeholder (0, 0), swapped or out of range."""
    status = (
        when(geo.is_valid_point(latitude, longitude), "usable")
        .when(isnull(latitude) | isnull(longitude), "missing")
        .when(geo.in_range(latitude, longitude), "placeholder")
        .when(geo.in_range(longitude, latitude), "swapped")
        .otherwise("out_of_range")
    )
    grouped = df.groupBy(
        lit(feed.name).alias("table_name"), "batch_date", status.alias("verdict")
    )
    return grouped.agg(
        count("*").alias("row_count"), F.min("row_id").alias("first_row_id")
    )
