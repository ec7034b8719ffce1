"""Split CSV files of any size into raw records, using the parsing rules in :mod:`tidystar.functions.csv_text`.

Small files are read whole by a single task. Larger files are read line by line in parallel, which is sufficient when
every line is a complete record. With multiline records, a task that starts mid-file can't know whether it is inside
a quoted field. Each line is therefore modeled as a state transition, with an end state for both possible start states
(outside and inside quotes). Transitions are composed within each split by the task that reads it, then across the
file's splits, to assign every line to its record. Only lines that belong to multiline records are shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    last,
    lit,
    monotonically_increasing_id,
)

from tidystar.functions.csv_text import has_open_quote_sql, records_sql
from tidystar.functions.text import sql_literal
from tidystar.operators.joins import join_dimension
from tidystar.plans.sizing import get_split_bytes
from tidystar.plans.workspace import materialize
from tidystar.sources.files import escaped, source_file

MAX_WHOLE_TEXT_BYTES = 32 << 20

_IS_BLANK = r"value RLIKE r'\A *+\r?\z'"
_LINE = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
_QUOTE_STATE_TYPE = (
    "struct<starts_open: boolean, ends_open: boolean, records_before: bigint>"
)


def max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a file that is read whole by a single task."""
    return min(get_split_bytes(spark), MAX_WHOLE_TEXT_BYTES)


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(
        list(map(escaped, paths)), lineSep="\n", recursiveFileLookup=True
    )


def read_whole_text_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each non-empty file at or under ``paths`` as one row, with its contents in ``value``."""
    return spark.read.text(
        list(map(escaped, paths)), wholetext=True, recursiveFileLookup=True
    )


def _compose_quote_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Cumulatively compose the ``from_outside`` and ``from_inside`` transitions over ``window`` (1 means inside quotes).

    A transition preserves, toggles or resets the state; only toggles after the last reset affect the result.
    """
    toggle_counts_df = transitions_df.withColumn(
        "flips", count_if(expr("from_outside > from_inside")).over(window)
    )
    last_reset = last(
        expr("if(from_outside = from_inside, from_inside + flips, NULL)"),
        ignorenulls=True,
    ).over(window)
    state_columns = {
        name: (coalesce(last_reset, lit(start_state)) + col("flips")) % 2
        for start_state, name in enumerate(("from_outside", "from_inside"))
    }
    return toggle_counts_df.withColumns(state_columns).drop("flips")


def _with_quote_states(lines_df: DataFrame) -> DataFrame:
    """Add each line's quote state for both cases: its split starting outside quotes, and starting inside.

    Each state holds whether the line starts and ends inside quotes, and how many records in the split end before it.
    """
    passthrough_fields = [*lines_df.dtypes, ("is_blank", "boolean")]
    output_schema = [
        *passthrough_fields,
        ("if_outside", _QUOTE_STATE_TYPE),
        ("if_inside", _QUOTE_STATE_TYPE),
    ]

    # Nested functions are pickled by value, so executors don't need this package installed.
    def compute_quote_states(
        chunk: pa.RecordBatch, start_state: int, record_count: int
    ) -> tuple[pa.StructArray, tuple[int, int]]:
        """Return per-line quote states, plus the final state and record count. See :func:`_compose_quote_transitions`."""
        from_outside = chunk["from_outside"].to_numpy()
        from_inside = chunk["from_inside"].to_numpy()
        toggle_counts = np.cumsum(from_outside > from_inside)
        last_reset_indices = np.maximum.accumulate(
            np.where(from_outside == from_inside, np.arange(len(chunk)), -1)
        )
        end_states = (
            np.where(
                last_reset_indices < 0,
                start_state,
                (from_inside + toggle_counts)[last_reset_indices],
            )
            + toggle_counts
        ) % 2
        is_record_end = (end_states == 0) & ~chunk["is_blank"].to_numpy(
            zero_copy_only=False
        )
        cumulative_records = record_count + np.cumsum(is_record_end)
        field_arrays = [
            np.append(start_state, end_states[:-1]) == 1,
            end_states == 1,
            cumulative_records - is_record_end,
        ]
        field_names = ["starts_open", "ends_open", "records_before"]
        return pa.StructArray.from_arrays(field_arrays, field_names), (
            end_states[-1],
            cumulative_records[-1],
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_split_key, parser_states = None, ()
        for batch in filter(len, batches):
            uris = batch["file"].field("uri")
            splits = batch["split"]
            is_split_boundary = pc.or_(
                pc.not_equal(uris[1:], uris[:-1]), pc.not_equal(splits[1:], splits[:-1])
            )
            for start, stop in pairwise(
                [0, *(np.flatnonzero(is_split_boundary) + 1), len(batch)]
            ):
                if (
                    split_key := (uris[start].as_py(), splits[start].as_py())
                ) != current_split_key:
                    current_split_key, parser_states = split_key, ((0, 0), (1, 0))
                chunk = batch[start:stop]
                quote_states, parser_states = zip(
                    *(
                        compute_quote_states(chunk, *parser_state)
                        for parser_state in parser_states
                    )
                )
                yield pa.record_batch(
                    [*(chunk[name] for name, _ in passthrough_fields), *quote_states],
                    [name for name, _ in output_schema],
                )

    quote_prefixed_sql = """concat('"', value)"""
    transitions_df = lines_df.selectExpr(
        "*",
        f"{_IS_BLANK} AS is_blank",
        f"int({has_open_quote_sql('value')}) AS from_outside",
        f"""int(NOT contains(value, '"') OR {has_open_quote_sql(quote_prefixed_sql)}) AS from_inside""",
    )
    return transitions_df.mapInArrow(
        process_partition, ", ".join(map(" ".join, output_schema))
    )


def _resolve_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Determine whether each split starts inside quotes (``starts_inside``) and its first record number (``first_no``)."""
    file_window = Window.partitionBy("file").orderBy("split")
    splits_df = lines_df.groupBy("file", "split").agg(
        expr("int(max_by(if_outside.ends_open, line))").alias("from_outside"),
        expr("int(max_by(if_inside.ends_open, line))").alias("from_inside"),
        expr("count_if(NOT if_outside.ends_open AND NOT is_blank)").alias(
            "ends_from_outside"
        ),
        expr("count_if(NOT if_inside.ends_open AND NOT is_blank)").alias(
            "ends_from_inside"
        ),
    )
    record_count = expr("if(starts_inside, ends_from_inside, ends_from_outside)")
    return (
        _compose_quote_transitions(splits_df, file_window)
        .withColumn(
            "starts_inside", lag("from_outside", default=0).over(file_window) == 1
        )
        .select(
            "file",
            "split",
            "starts_inside",
            (F.sum(record_count).over(file_window) - record_count).alias("first_no"),
        )
    )


def _reassemble_records(lines_df: DataFrame) -> DataFrame:
    # Materialize because a second scan may produce different split boundaries.
    lines_df = materialize(_with_quote_states(lines_df), compression="zstd")
    lines_df = (
        join_dimension(
            lines_df,
            materialize(_resolve_split_start_states(lines_df)),
            ["file", "split"],
            how="inner",
            spread_by=None,
        )
        .withColumn("course", expr("if(starts_inside, if_inside, if_outside)"))
        .withColumn("record_no", expr("first_no + course.records_before"))
    )
    is_multiline = expr("course.starts_open OR course.ends_open")
    single_line_df = lines_df.filter(~is_multiline & ~col("is_blank")).select(
        "record_no", "file", "value"
    )
    concatenated_lines = expr(
        r"array_join(sort_array(collect_list(struct(line, value))).value, '\n')"
    )
    records_df = single_line_df.union(
        lines_df.filter(is_multiline)
        .groupBy("record_no", "file")
        .agg(concatenated_lines)
    )
    trimmed_record_sql = r"regexp_replace(value, r'\r\z', '')"
    return records_df.selectExpr(
        "file",
        "struct(0L AS split, record_no AS line)",
        "record_no = 0",
        trimmed_record_sql,
    )


def read_first_line(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the first non-blank line of one of the files into a ``record`` column."""
    return (
        _read_lines(spark, paths)
        .filter(f"NOT {_IS_BLANK}")
        .selectExpr(f"{_LINE} AS record")
        .limit(1)
    )


def _read_large_file_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read records from large files. Records aren't shuffled unless a line ends inside quotes or repeats the header."""
    large_files_df = _read_lines(spark, paths).filter(
        f"_metadata.file_size > {max_whole_file_bytes(spark)}"
    )
    position_columns = col("_metadata.file_block_start").alias(
        "split"
    ), monotonically_increasing_id().alias("line")
    lines_df = large_files_df.select(
        source_file().alias("file"), *position_columns, "value"
    )
    non_blank_df = lines_df.filter(f"NOT {_IS_BLANK}")
    header_row = read_first_line(spark, paths).first()
    is_header_sql = f"{_LINE} = {sql_literal(header_row.record if header_row else '')}"
    can_skip_reassembly_sql = f"""NOT bool_or({has_open_quote_sql('value')}) AND count_if({is_header_sql}) = 1
        AND min(line) FILTER (WHERE split = 0) <=> min(line) FILTER (WHERE {is_header_sql})"""
    if (
        non_blank_df.groupBy("file.uri")
        .agg(expr(can_skip_reassembly_sql).alias("is_plain"))
        .filter("NOT is_plain")
        .isEmpty()
    ):
        return non_blank_df.selectExpr(
            "file", "struct(split, line)", is_header_sql, _LINE
        )
    return _reassemble_records(lines_df)


def read_raw_records(
    spark: SparkSession, paths: Sequence[str], largest_file_bytes: int
) -> DataFrame:
    """Read non-blank records with columns ``file``, ``place`` (sort key within the file), ``is_header`` and ``record``."""
    threshold_bytes = max_whole_file_bytes(spark)
    small_files_df = read_whole_text_files(spark, paths).filter(
        f"_metadata.file_size <= {threshold_bytes}"
    )
    exploded_df = small_files_df.select(
        source_file().alias("file"),
        expr(f"posexplode({records_sql('value')}) AS (number, record)"),
    )
    position_sql = "struct(0L AS split, bigint(number) AS line) AS place"
    records_df = exploded_df.selectExpr(
        "file", position_sql, "number = 0 AS is_header", "record"
    )
    return (
        records_df
        if largest_file_bytes <= threshold_bytes
        else records_df.union(_read_large_file_records(spark, paths))
    )
