"""Helpers for building small tables and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidystar.models.audit import AUDIT_MODEL
from tidystar.models.crime import CRIME_INCIDENTS
from tidystar.models.inbox import INBOX_FILES
from tidystar.models.parking import METER_INVENTORY, STREETS
from tidystar.models.social import SOCIAL_SURVEY
from tidystar.models.spec import Table
from tidystar.models.traffic import TRAFFIC_CRASHES

FEEDS = (SOCIAL_SURVEY, METER_INVENTORY, CRIME_INCIDENTS, TRAFFIC_CRASHES)
ALL_TABLES = (*FEEDS, INBOX_FILES, STREETS, *AUDIT_MODEL.tables)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))

# Disable broadcast joins and shuffle partition coalescing so small inputs get the same plans as large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_arrow_table(table: Table, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Omitted columns are null, but feeds default to row IDs from 1 and a January batch date."""
    records_with_defaults = [
        {"row_id": row_id, "batch_date": JANUARY, **record}
        for row_id, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(
        records_with_defaults,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]),
    )


def create_df(spark: SparkSession, table: Table, *records: Mapping) -> DataFrame:
    """Build a DataFrame from records, using the defaults of :func:`create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(table, records), table.ddl)


def write_stream_file(source_dir: Path, table: Table, *records: Mapping) -> None:
    """Write a new Parquet file to a stream's source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(table, records),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )


def count_parquet_rows(directory: str) -> int:
    """Count the rows in all Parquet part files under a directory, including obsolete rows."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    )


def _order(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        [value is None for value in row],
        non_float_keys,
        [value for value in row if isinstance(value, float)],
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only the given columns."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values as a sorted list."""
    return [value for (value,) in rows(df, column)]


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the tables in ``data_dir`` loaded and NaN converted to null."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        nan_to_null = ", ".join(
            f"nullif({name}, 'nan') AS {name}"
            for name, dtype in table.types.items()
            if dtype == "double"
        )
        columns = f"* REPLACE ({nan_to_null})" if nan_to_null else "*"
        connection.sql(
            f"CREATE TABLE {table.name} AS SELECT {columns} FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def assert_same_result(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    expected_types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    actual_rows = sorted(map(tuple, actual.collect()), key=_order)
    expected_rows = sorted(expected.fetchall(), key=_order)

    def is_close(a, b) -> bool:
        return (
            a == b
            or isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, abs_tol=1e-7)
        )

    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(map(is_close, actual_row, expected_row)):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the shuffle records written. Adaptive query execution must be disabled."""

    def count_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def assert_plan_scales(df: DataFrame) -> None:
    """Assert that the plan has no cross joins, nested loop joins or row-at-a-time Python UDFs."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )


def parse_csv_reference(text: str) -> list[list[str] | None]:
    """Parse CSV text into one list of fields per record, or None for a record with an unclosed quote."""
    text = text.removeprefix("\ufeff")
    records = []
    fields = [""]
    pos = 0
    record_start = 0
    field_start = 0
    in_quotes = False
    while pos <= len(text):
        char = text[pos : pos + 1]
        pair = text[pos : pos + 2]
        step = 1
        if in_quotes and not char:
            return [*records, None]
        if in_quotes and char == '"':
            in_quotes = pair == '""'
            fields[-1] += '"' * in_quotes
            step += in_quotes
        elif not in_quotes and char == '"' and pos == field_start:
            in_quotes = True
        elif not in_quotes and char == ",":
            fields, field_start = [*fields, ""], pos + 1
        elif not in_quotes and (char in ("", "\n") or pair == "\r\n"):
            if text[record_start:pos].strip(" "):
                records.append(fields)
            step += pair == "\r\n"
            fields = [""]
            record_start = pos + step
            field_start = pos + step
        else:
            fields[-1] += char
        pos += step
    return records
