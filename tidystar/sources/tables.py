"""Helpers for reading Parquet tables from a data directory and creating DataFrames from literal rows."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

from tidystar.functions.text import missing_to_null_sql, quoted
from tidystar.models.spec import Table


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since some writers store missing numbers as NaN."""
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {
            name: expr(missing_to_null_sql(quoted(name), "double"))
            for name in double_columns
        }
    )


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet data with a table's declared schema."""
    return nan_as_null(spark.read.schema(table.ddl).parquet(path))


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data directory."""
    return read_parquet(spark, table_path(data_dir, table), table)


def load_all(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a data directory."""
    return [load(spark, data_dir, table) for table in tables]


def create_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame from literal rows, with a size known to the optimizer. Missing columns are null."""
    rows_json = json.dumps(list(rows), default=lambda value: value.isoformat())
    parsed = from_json(
        lit(rows_json), f"array<struct<{table.ddl}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def create_empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return create_dataframe(spark, table, []).filter("false")
