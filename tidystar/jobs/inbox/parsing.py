"""Parse delivered CSV files with different schemas into a common format of records and cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, expr, when

from tidystar.functions.csv_text import (
    field_count_sql,
    fields_sql,
    has_open_quote_sql,
    records_sql,
)
from tidystar.functions.inference import compatible_types_sql, narrowest_type_sql
from tidystar.functions.text import missing_to_null_sql
from tidystar.models.spec import Field, Table, id_field
from tidystar.operators.columns import with_column_no_inline
from tidystar.plans.sizing import repartition_small_scan
from tidystar.sources.store import TableStore

RECORDS_PER_CHUNK = 200

MALFORMED_RECORDS = Table(
    "malformed_records",
    (
        id_field("delivery_id"),
        id_field("record_no"),
        Field("problem"),
        Field("field_count", "int"),
        Field("header_fields", "int"),
        Field("file_path"),
        Field("record_text"),
    ),
    ("delivery_id", "record_no"),
)


def _split(inbox: DataFrame) -> DataFrame:
    with_size = inbox.withColumn(
        "input_file_size", expr("bigint(coalesce(octet_length(csv_text), 0))")
    )
    with_records = with_column_no_inline(
        with_size, "records", expr(records_sql("csv_text"))
    ).drop("csv_text")
    first_record = "get(records, 0)"
    return with_column_no_inline(
        with_records,
        "header",
        expr(
            f"if({has_open_quote_sql(first_record)}, NULL, {fields_sql(first_record)})"
        ),
    )


def parse_deliveries(inbox: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``input_file_size``, raw ``records`` (header first), ``header`` and ``readable``.

    A file is readable if it exists and has a header, no unclosed quotes and no record with more fields than the header.
    """
    all_records_valid = (
        f"forall(records, record -> {field_count_sql('record')} <= size(header))"
    )
    return with_column_no_inline(
        _split(inbox),
        "readable",
        expr(f"coalesce(header IS NOT NULL AND {all_records_valid}, false)"),
    )


def data_records(
    files: DataFrame, keep: Sequence[str], keep_empty_files: bool = False
) -> DataFrame:
    """Explode readable parsed files into one row per data record: the ``keep`` columns, ``record_no`` and ``fields``.

    Files are split into chunks first, so a large file is spread across tasks even when there are few files. With
    ``keep_empty_files``, a header-only file yields one row with no record number or fields.
    """
    chunk_starts = f"sequence(1, greatest(1, size(records) - 1), {RECORDS_PER_CHUNK})"
    # `slice` would copy the whole file for every chunk, so look up each chunk's records by index.
    indexes = f"sequence(start, least(start + {RECORDS_PER_CHUNK - 1}, size(records)))"
    chunks_sql = f"transform({chunk_starts}, start -> struct(start, array_compact(transform({indexes}, n -> get(records, n)))))"
    chunks = files.filter("readable").selectExpr(
        *keep, f"inline({chunks_sql}) AS (first_no, piece)"
    )
    explode = "posexplode_outer" if keep_empty_files else "posexplode"
    chunks = repartition_small_scan(chunks, "delivery_id", "first_no")
    records = chunks.selectExpr(
        *keep, "first_no", f"{explode}(piece) AS (offset, record)"
    )
    records = with_column_no_inline(records, "fields", expr(fields_sql("record")))
    return records.selectExpr(*keep, "bigint(first_no + offset) AS record_no", "fields")


def field_by_header_sql(name_sql: str) -> str:
    """Return SQL for the raw field under the first header equal to the expression ``name_sql``, or null if absent."""
    return f"get(fields, int(array_position(header, {name_sql})) - 1)"


def _explode_cells(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    records = records.withColumn("fields", coalesce("fields", array()))
    cells = records.selectExpr(
        *keep, "record_no", "posexplode(arrays_zip(header, fields)) AS (offset, cell)"
    )
    return cells.selectExpr(
        *keep,
        "record_no",
        "offset + 1 AS column_no",
        "cell.header AS column_name",
        f"{missing_to_null_sql('cell.fields')} AS cell_value",
    )


def scan_cells(inbox: DataFrame) -> DataFrame:
    """Return one row per data record and header column. Missing-value markers and absent fields become null."""
    return _explode_cells(
        data_records(parse_deliveries(inbox), ["delivery_id", "header"]),
        ["delivery_id"],
    )


def profile_columns(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Profile each column of each readable parsed file: present and missing counts, and types that fit all values."""
    return (
        _explode_cells(
            data_records(files, [*keep, "header"], keep_empty_files=True), keep
        )
        .groupBy(*keep, "column_no", "column_name")
        .agg(
            expr(f"bit_and({compatible_types_sql('cell_value')})").alias(
                "fitting_types"
            ),
            count("cell_value").alias("present_values"),
            expr("count(record_no) - count(cell_value)").alias("missing_values"),
        )
    )


def infer_types(inbox: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its values. A column with only missing values is a double."""
    all_missing = expr("present_values = 0 AND missing_values > 0")
    return profile_columns(parse_deliveries(inbox), ["delivery_id"]).select(
        "delivery_id",
        "column_no",
        "column_name",
        when(all_missing, "double")
        .otherwise(expr(narrowest_type_sql("fitting_types")))
        .alias("inferred_type"),
        "present_values",
        "missing_values",
    )


def malformed_records(inbox: DataFrame) -> DataFrame:
    """Return records with an unclosed quote or a field count that differs from the header (record 0)."""
    records = _split(inbox).selectExpr(
        "delivery_id",
        "file_path",
        "array_size(header) AS header_fields",
        "posexplode(records) AS (record_no, record_text)",
    )
    problem = """CASE
        WHEN field_count IS NULL THEN 'open_quote'
        WHEN field_count < header_fields THEN 'too_few_fields'
        WHEN field_count > header_fields THEN 'too_many_fields' END"""
    return (
        with_column_no_inline(
            records, "field_count", expr(field_count_sql("record_text"))
        )
        .withColumns(
            {"problem": expr(problem), "record_no": col("record_no").cast("bigint")}
        )
        .filter("problem IS NOT NULL")
        .select(*MALFORMED_RECORDS.columns)
    )


def quarantine_malformed_records(store: TableStore, inbox: DataFrame) -> DataFrame:
    """Store malformed records with their text and file path, replacing earlier results for the same deliveries."""
    with store.transaction() as tx:
        tx.delete(MALFORMED_RECORDS, inbox.select("delivery_id"))
        return tx.append(MALFORMED_RECORDS, malformed_records(inbox))
