"""Read and write a model's tables over JDBC. The database's JDBC driver JAR must be on the classpath."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidystar.models.spec import Model, Table
from tidystar.operators.columns import conform_to_schema
from tidystar.sources.store import Snapshot

DEFAULT_CONNECTIONS = 8


def to_database_table(model: Model, table: Table) -> Table:
    """Return ``table`` with its name prefixed by the model name, since models share table names like ``location``."""
    return replace(
        table, name=f"{model.name}_{table.name.removeprefix(f'{model.name}_')}"
    )


def build_write_options(
    table: Table, connections: int = DEFAULT_CONNECTIONS
) -> dict[str, str]:
    """Build JDBC options that create a missing table with its declared column widths and limit concurrent connections."""
    options = {"dbtable": table.name, "numPartitions": str(connections)}
    column_types = ", ".join(
        f"{field.name} VARCHAR({field.width})" for field in table.fields if field.width
    )
    return (
        options | {"createTableColumnTypes": column_types} if column_types else options
    )


def build_read_options(
    table: Table, min_id: int, max_id: int, connections: int = DEFAULT_CONNECTIONS
) -> dict[str, str]:
    """Build JDBC options that read one primary key range per connection, with timestamps as ``timestamp_ntz``."""
    return {
        "dbtable": table.name,
        "partitionColumn": table.primary_key[0],
        "lowerBound": str(min_id),
        "upperBound": str(max_id + 1),
        "numPartitions": str(connections),
        "preferTimestampNTZ": "true",
    }


def export_model(
    snapshot: Snapshot,
    model: Model,
    jdbc_options: Mapping[str, str],
    connections: int = DEFAULT_CONNECTIONS,
) -> None:
    """Append a model's stored rows to the tables named by :func:`to_database_table`, parent tables first.

    ``jdbc_options`` holds Spark's JDBC options, such as ``url``. Spark commits per task, so export to empty tables
    and truncate them before retrying a failed export.
    """
    for table in model.tables:
        write_options = build_write_options(
            to_database_table(model, table), connections
        )
        snapshot.read(table).write.save(
            format="jdbc", mode="append", **jdbc_options, **write_options
        )


def read_table(
    spark: SparkSession,
    table: Table,
    jdbc_options: Mapping[str, str],
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Read a declared table from a database in parallel. Column names are matched case-insensitively."""
    key_column = table.primary_key[0]
    bounds_query = f"SELECT min({key_column}) AS lowest, max({key_column}) AS highest FROM {table.name}"
    min_id, max_id = spark.read.load(
        format="jdbc", query=bounds_query, **jdbc_options
    ).first()
    df = spark.read.load(
        format="jdbc",
        **jdbc_options,
        **build_read_options(table, min_id or 0, max_id or 0, connections),
    )
    return conform_to_schema(df.toDF(*map(str.lower, df.columns)), table)
