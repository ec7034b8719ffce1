"""DataFrame column projections and schema helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from tidystar.functions.convert import convert_sql
from tidystar.functions.text import missing_to_null_sql, quoted
from tidystar.models.spec import Table


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise if any named column is missing. The check is case-sensitive, unlike Spark's default resolution."""
    columns = set(df.columns)
    missing = [name for name in names if name not in columns]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Raise if any is missing, since that indicates a source schema change."""
    require_columns(df, names)
    return df.drop(*names)


def nullify_missing_values(df: DataFrame) -> DataFrame:
    """Replace missing-value markers and NaN with null in all columns, as reading them from CSV would."""
    return df.selectExpr(
        *(
            f"{missing_to_null_sql(quoted(name), dtype)} AS {quoted(name)}"
            for name, dtype in df.dtypes
        )
    )


def conform_to_schema(
    df: DataFrame, table: Table, convert_text: bool = True
) -> DataFrame:
    """Select the table's columns, converting values to the declared types and filling missing columns with null."""
    source_types = dict(df.dtypes)

    def build_cast_sql(name: str, data_type: str) -> str:
        if name not in source_types:
            return f"cast(NULL AS {data_type})"
        if source_types[name] == "string":
            return convert_sql(quoted(name), data_type if convert_text else "string")
        return f"cast({quoted(name)} AS {data_type})"

    return df.selectExpr(
        *(
            f"{build_cast_sql(name, dtype)} AS {quoted(name)}"
            for name, dtype in table.types.items()
        )
    )


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make column names unique, ignoring case, by adding numeric suffixes. Empty names become ``unnamed``."""
    seen: dict[str, str] = {}
    for name in names:
        candidate, suffix = name or "unnamed", 0
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name or 'unnamed'}_{suffix}"
        seen[candidate.lower()] = candidate
    return list(seen.values())


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines a plain projection into every filter and array lambda that references it. It doesn't
    inline across a generator, so the expression is wrapped in a single-element array and exploded.
    """
    return df.select("*", explode(array(expr)).alias(name))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
