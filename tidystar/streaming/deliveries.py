"""Streaming jobs that clean and audit incoming files. An invalid file is audited and never fails the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tidystar.functions.csv_text import header_indexes_sql
from tidystar.functions.text import normalize_name
from tidystar.jobs.audit.trail import Clock, record_runs, with_run_timestamps, utc_now
from tidystar.jobs.inbox.runs import process_deliveries
from tidystar.jobs.parking.cleaning import (
    CATEGORY,
    FEED_LAYOUT,
    UNUSED_COLUMNS,
    clean_meters,
)
from tidystar.models.audit import READ_FAILED, SUCCEEDED, TRANSFORM_FAILED
from tidystar.models.inbox import INBOX_FILES
from tidystar.models.parking import METER_INVENTORY
from tidystar.models.spec import Field, Table
from tidystar.operators.joins import join_dimension
from tidystar.plans.workspace import materialize
from tidystar.sources import csv, files
from tidystar.sources.csv_records import read_raw_records
from tidystar.sources.store import TableStore, Transaction
from tidystar.sources.tables import create_dataframe, create_empty_dataframe
from tidystar.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    add_to_totals,
    list_batch_files,
    start_stream_to_store,
    read_table_stream,
)

DAILY_DELIVERIES = Table(
    "daily_deliveries",
    (
        Field("category_key"),
        Field("arrival_date", "date"),
        *(
            Field(name, "bigint")
            for name in (
                "deliveries",
                "failed_deliveries",
                "bytes_received",
                "records_read",
            )
        ),
    ),
    ("category_key", "arrival_date"),
)

METER_JOB = "watch_meter_files"

_LANDED_FILES = Table(
    "landed_files",
    (
        Field("file_name"),
        Field("input_file_size", "bigint"),
        Field("time_of_arrival", "timestamp_ntz"),
    ),
)


def watch_inbox(
    source: str,
    store: TableStore,
    pace: TriggerConfig = AVAILABLE_NOW,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Process and audit each delivery, and maintain totals per category and arrival date."""

    def process_batch(tx: Transaction, deliveries_df: DataFrame) -> None:
        deltas_df = process_deliveries(
            tx, deliveries_df, recipes={}, clock=clock
        ).select(
            normalize_name("category_name"),
            col("time_of_arrival").cast("date"),
            lit(1),
            (col("run_status") != SUCCEEDED).cast("int"),
            "input_file_size",
            "initial_count_of_records",
        )
        add_to_totals(tx, DAILY_DELIVERIES, deltas_df.toDF(*DAILY_DELIVERIES.columns))

    return start_stream_to_store(
        read_table_stream(store.spark, source, INBOX_FILES, pace),
        store,
        "watch_inbox",
        process_batch,
        pace,
    )


def _parse_meter_records(records_df: DataFrame) -> DataFrame:
    """Parse raw records, including headers, into the feed's columns as strings, using each file's own layout."""
    layouts_df = csv.with_parsed_fields(records_df.filter("is_header")).select(
        "file.uri",
        files.decode_file_path("file").alias("file_name"),
        array_size("fields").alias("width"),
        expr(header_indexes_sql("fields", METER_INVENTORY.columns)).alias("positions"),
        expr(
            f"array_contains({header_indexes_sql('fields', FEED_LAYOUT.needs)}, -1)"
        ).alias("lacks_columns"),
    )
    records_df = join_dimension(
        records_df.select("*", "file.uri"),
        materialize(layouts_df),
        "uri",
        spread_by="place",
    )
    field_exprs = (
        f"get(fields, positions[{index}]) AS {name}"
        for index, name in enumerate(METER_INVENTORY.columns)
    )
    error_flags = (
        "lacks_columns",
        "coalesce(array_size(fields) > width, true) AS is_malformed",
    )
    return csv.with_parsed_fields(records_df).selectExpr(
        "file_name", "place", "is_header", *error_flags, *field_exprs
    )


def _build_meter_file_runs(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Build one audit run per input file, with its status and record counts."""
    used_column_types = {
        name: data_type
        for name, data_type in METER_INVENTORY.types.items()
        if name not in UNUSED_COLUMNS
    }
    invalid_value_sql = " OR ".join(
        csv.is_invalid_value_sql(name, data_type)
        for name, data_type in used_column_types.items()
        if data_type != "string"
    )
    status_sql = f"""CASE
        WHEN bool_or(is_malformed) THEN '{READ_FAILED}'
        WHEN bool_or(lacks_columns OR NOT is_header AND ({invalid_value_sql})) THEN '{TRANSFORM_FAILED}'
        ELSE '{SUCCEEDED}' END AS run_status"""
    file_status_df = records_df.groupBy("file_name").agg(
        expr(status_sql), expr("count_if(NOT is_header) AS rows")
    )
    runs_df = files_df.join(file_status_df, "file_name", "left").fillna(
        {"run_status": READ_FAILED}
    )
    return runs_df.selectExpr(
        *files_df.columns,
        f"if(run_status = '{READ_FAILED}', 0, rows) AS initial_count_of_records",
        f"if(run_status = '{SUCCEEDED}', rows, 0) AS count_of_processed_records",
        "run_status",
    )


def watch_meter_files(
    source: str,
    target: str,
    audit: TableStore,
    category: str = CATEGORY,
    pace: TriggerConfig = AVAILABLE_NOW,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Clean the meter CSV files arriving in ``source`` and write one directory per micro-batch under ``target``.

    Columns are matched by name, so they may come in any order and use the senders' header names. Every file gets
    an audit run, even if it is empty. The stream is only used for file discovery; the files are read in batch mode.
    """
    spark = audit.spark
    column_names = METER_INVENTORY.columns

    def process_batch(tx: Transaction, _: DataFrame) -> None:
        start_time = clock()
        paths = list_batch_files(audit, METER_JOB, tx.progress(METER_JOB))
        file_metadata = [
            (path, *(files.get_file_status(spark, path) or (0, start_time)))
            for path in paths
        ]
        file_sizes = {path: size for path, size, _ in file_metadata if size}
        records_df = _parse_meter_records(
            read_raw_records(
                spark, list(file_sizes), max(file_sizes.values(), default=0)
            )
        )
        files_df = create_dataframe(
            spark,
            _LANDED_FILES,
            (dict(zip(_LANDED_FILES.columns, entry)) for entry in file_metadata),
        )
        runs_df = materialize(_build_meter_file_runs(files_df, records_df))
        valid_files_df = runs_df.filter(col("run_status") == SUCCEEDED).select(
            "file_name"
        )
        valid_records_df = join_dimension(
            records_df.filter("NOT is_header"),
            valid_files_df,
            "file_name",
            how="semi",
            spread_by="place",
        )
        clean_df = clean_meters(
            csv.cast_fields_by_name(
                valid_records_df, column_names, METER_INVENTORY.types
            )
        )
        csv.write_csv(clean_df, f"{target}/batch-{tx.progress(METER_JOB):09d}")
        runs_df = with_run_timestamps(runs_df, start_time, clock()).withColumn(
            "category_name", lit(category)
        )
        record_runs(tx, runs_df, order_by="file_name")

    file_stream_df = spark.readStream.options(**pace.source_options).text(str(source))
    return start_stream_to_store(file_stream_df, audit, METER_JOB, process_batch, pace)


def read_clean_meters(spark: SparkSession, target: str) -> DataFrame:
    """Read the output of :func:`watch_meter_files`."""
    empty_df = clean_meters(create_empty_dataframe(spark, METER_INVENTORY))
    return (
        csv.read_csv_output(spark, target, empty_df.dtypes)
        if files.exists(spark, target)
        else empty_df
    )
