"""Read and write CSV files with headers in the raw, clean and normalized zones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr

from tidystar.functions.convert import (
    FILE_TYPE_PATTERNS,
    INTEGER_WITH_ZERO_FRACTION_PATTERN,
    matches_sql,
)
from tidystar.functions.csv_text import fields_sql, has_open_quote_sql
from tidystar.functions.inference import compatible_types_sql, narrowest_type_sql
from tidystar.functions.text import (
    sql_literal,
    sql_literals,
    missing_to_null_sql,
    quoted,
)
from tidystar.models.spec import Table
from tidystar.operators.columns import deduplicate_column_names, with_column_no_inline
from tidystar.plans.sizing import get_input_bytes, repartition_small_scan
from tidystar.plans.workspace import new_scratch_path
from tidystar.sources import files
from tidystar.sources.csv_records import (
    read_first_line,
    max_whole_file_bytes,
    read_raw_records,
)

# By default, Spark escapes with a backslash and trims whitespace on write; both would alter values.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_OUTPUT_FORMAT = {
    **DIALECT,
    "header": True,
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Optional metadata columns: the row's source file (see `files.source_file`) and a sort key for file order.
SOURCE_FILE = "_file"
POSITION = "_position"

_FIELDS = f"if({has_open_quote_sql('record')}, NULL, {fields_sql('record')})"


def _cast_sql(name: str, data_type: str, on_invalid_sql: str) -> str:
    """Build SQL to validate and cast a raw field. A plain cast would accept ``12d`` as 12 and ``2024`` as a date."""
    column_sql = quoted(name)
    value_sql = missing_to_null_sql(quoted(name))
    if data_type == "string":
        return value_sql
    pattern = FILE_TYPE_PATTERNS.get(data_type.partition("(")[0], "")
    input_sql = (
        f"substring_index({column_sql}, '.', 1)"
        if pattern == INTEGER_WITH_ZERO_FRACTION_PATTERN
        else column_sql
    )
    typed_sql = f"if({matches_sql(column_sql, pattern)}, try_cast({input_sql} AS {data_type}), NULL)"
    return f"if({value_sql} IS NULL, NULL, coalesce({typed_sql}, {on_invalid_sql}))"


def is_invalid_value_sql(name: str, data_type: str) -> str:
    """Build a SQL predicate that is true when a non-missing raw field can't be cast to ``data_type``."""
    return f"({missing_to_null_sql(quoted(name))} IS NOT NULL AND {_cast_sql(name, data_type, 'NULL')} IS NULL)"


def strict_cast_sql(name: str, data_type: str) -> str:
    """Build SQL to cast a raw field. Missing-value markers become null and invalid values raise an error."""
    message = sql_literal(f"column {name} is {data_type} but holds: ")
    return _cast_sql(name, data_type, f"raise_error({message} || {quoted(name)})")


def cast_fields_by_name(
    records: DataFrame,
    column_names: Sequence[str],
    types: Mapping[str, str],
    *keep: str,
) -> DataFrame:
    """Select and cast the named columns, followed by the ``keep`` columns. Columns not in ``types`` remain strings."""
    cast_exprs = (
        f"{strict_cast_sql(name, types.get(name, 'string'))} AS {quoted(name)}"
        for name in column_names
    )
    return records.selectExpr(*cast_exprs, *keep)


def with_parsed_fields(records: DataFrame) -> DataFrame:
    """Parse each raw ``record`` into a ``fields`` array, which is null if the record has an unclosed quote."""
    return with_column_no_inline(records, "fields", expr(_FIELDS))


def _read_header(spark: SparkSession, path: str, records: DataFrame) -> list[str]:
    """Read the column names from one of the files. Only the first line is needed unless the header is multiline."""
    header_row = read_first_line(spark, [path]).selectExpr(_FIELDS).first()
    if header_row and header_row[0] is None:
        header_row = records.filter("is_header").selectExpr(_FIELDS).first()
    if header_row is None or header_row[0] is None:
        raise ValueError(f"{path} has no header")
    return header_row[0]


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    add: Sequence[str] = (),
    listing: files.FileListing | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header.

    ``types`` is matched by column name, so column order doesn't matter; other columns remain strings. Missing-value
    markers become null and short records are padded with nulls. A record with too many fields, a value that can't
    be cast or a mismatched header fails the action that reads it, rather than silently losing data.

    Files of any size are parsed according to :mod:`tidystar.functions.csv_text`, and ``path`` is not treated as a glob.
    ``add`` may include ``SOURCE_FILE`` and ``POSITION``. Pass an existing ``listing`` to avoid listing the files again.
    """
    records = read_raw_records(
        spark, [path], (listing or files.describe(spark, path)).largest_bytes
    )
    header = _read_header(spark, path, records)
    is_data_sql = f"""CASE
        WHEN fields IS NULL OR size(fields) > {len(header)} THEN raise_error(concat('malformed CSV record: ', record))
        WHEN is_header AND fields != array({sql_literals(header)})
            THEN raise_error(concat('the CSV header does not conform to that of the other files: ', file.uri))
        ELSE NOT is_header END"""
    column_names = deduplicate_column_names(header)
    metadata_exprs = (
        f"file AS {SOURCE_FILE}",
        f"struct(file.uri, place) AS {POSITION}",
    )
    field_exprs = (
        f"get(fields, {index}) AS {quoted(name)}"
        for index, name in enumerate(column_names)
    )
    return cast_fields_by_name(
        with_parsed_fields(records)
        .filter(is_data_sql)
        .selectExpr(*field_exprs, *metadata_exprs),
        column_names,
        types or {},
        *add,
    )


def infer_csv_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Infer column types for :func:`read_csv` in one pass over all values: bigint, double, boolean or string."""
    raw_df = read_csv(spark, path)
    type_exprs = (
        narrowest_type_sql(f"bit_and({compatible_types_sql(quoted(name))})")
        for name in raw_df.columns
    )
    type_names = raw_df.selectExpr(*type_exprs).first()
    return {
        column: "bigint" if name == "long" else name
        for column, name in zip(raw_df.columns, type_names)
    }


def read_csv_output(
    spark: SparkSession, path: str, dtypes: Sequence[tuple[str, str]]
) -> DataFrame:
    """Read :func:`write_csv` output using the ``(name, type)`` pairs as the schema. Each part file is read by one task."""
    reader = spark.read.options(
        **_OUTPUT_FORMAT, multiLine=True, lineSep="\n", recursiveFileLookup=True
    )
    return reader.csv(
        files.escaped(path), Table.of("written", dtypes).ddl, mode="FAILFAST"
    )


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    mark_complete: bool = True,
) -> int:
    """Write CSV part files with headers, overwriting any previous output, and return the row count.

    With ``partition_by``, dynamic partition overwrite replaces only the partitions that receive rows. Raises
    ``FileExistsError`` without writing if the directory contains anything other than previous Spark output.
    """
    if files.has_non_spark_files(df.sparkSession, path):
        raise FileExistsError(f"{path} holds files that aren't an earlier output")
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.options(
        **_OUTPUT_FORMAT,
        quoteAll=len(df.columns) == 1,
        **({} if mark_complete else files.NO_SUCCESS_MARKER),
    )
    if partition_by:
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.csv(path, mode="overwrite")
    return observation.get["rows"]


def zone_path(source: str, zone: str) -> str:
    """Return the directory for ``zone``, a sibling of the directory containing ``source`` (an absolute path)."""
    return f"{source.rstrip('/').rsplit('/', 2)[0]}/{zone}"


def clean_output_path(source: str) -> str:
    """Return the clean-zone path for a raw input: ``X/raw/f.csv`` maps to ``X/clean/processed_f.csv``."""
    return f"{zone_path(source, 'clean')}/processed_{source.rstrip('/').rsplit('/', 1)[-1]}"


def export_csv(
    df: DataFrame, table: Table, zone: str = "raw", folder_per_batch: bool = False
) -> str:
    """Export a feed's rows unchanged to a zone in scratch storage, as input for a file job.

    Small feeds are repartitioned into several files, since a small file is read by one task. The reader splits large files.
    """
    spark = df.sparkSession
    path = f"{new_scratch_path(spark, 'zones')}/{zone}/{table.name}.csv"
    if folder_per_batch and not df.isEmpty():
        write_csv(df.withColumn("batch", col("batch_date")), path, partition_by="batch")
    else:
        write_csv(
            (
                df
                if get_input_bytes(df) > max_whole_file_bytes(spark)
                else repartition_small_scan(df, "row_id")
            ),
            path,
        )
    return path
