"""Streaming jobs that monitor the audit trail. Runs and errors can arrive late and out of order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tidystar.functions.times import hour_start, seconds_between
from tidystar.jobs.audit.reports import with_file_column
from tidystar.models.audit import RECORD_ERRORS, RUNS
from tidystar.models.spec import Field, Table, id_field
from tidystar.operators.joins import join_dimension
from tidystar.plans.workspace import materialize
from tidystar.sources.store import Snapshot, TableStore, Transaction
from tidystar.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    add_to_totals,
    start_stream_to_store,
    read_table_stream,
)

RETRY_GAP_MINUTES = 30

RETRY_EPISODES = Table(
    "retry_episodes",
    (
        Field("file_name"),
        Field("first_start", "timestamp_ntz"),
        Field("last_start", "timestamp_ntz"),
        Field("attempts", "bigint"),
        Field("empty_runs", "bigint"),
        Field("ended_well", "boolean"),
        id_field("last_run_id"),
    ),
    ("file_name", "first_start"),
)

# hour_start is null when a run's errors have arrived but the run itself has not.
RUN_TALLIES = Table(
    "run_tallies",
    (
        id_field("processing_file_id"),
        Field("hour_start", "timestamp_ntz"),
        Field("records_read", "bigint"),
        Field("error_records", "bigint"),
    ),
    ("processing_file_id",),
)

HOURLY_ERRORS = Table(
    "hourly_errors",
    (
        Field("hour_start", "timestamp_ntz"),
        *(
            Field(name, "bigint")
            for name in (
                "run_count",
                "runs_with_errors",
                "records_read",
                "error_records",
            )
        ),
    ),
    ("hour_start",),
)


def _combine_episodes(episodes_df: DataFrame, group_key: Column) -> DataFrame:
    """Merge episodes that have the same file path and ``group_key``."""
    combined_df = episodes_df.groupBy("file_name", group_key).agg(
        F.min("first_start").alias("first_start"),
        F.sum("attempts").alias("attempts"),
        F.sum("empty_runs").alias("empty_runs"),
        F.max(struct("last_start", "last_run_id", "ended_well")).alias("last_run"),
    )
    return combined_df.select("*", "last_run.*").select(*RETRY_EPISODES.columns)


def _find_candidate_episode_keys(
    stored_df: DataFrame, buckets_df: DataFrame
) -> DataFrame:
    """Return the keys of stored episodes that new runs could merge with, so other episodes aren't rewritten."""
    gap = expr(f"INTERVAL {RETRY_GAP_MINUTES} MINUTES")
    time_bounds = (F.min("first_start") - gap).alias("earliest"), (
        F.max("last_start") + gap
    ).alias("latest")
    joined_df = join_dimension(
        stored_df,
        buckets_df.groupBy("file_name").agg(*time_bounds),
        "file_name",
        how="inner",
        spread_by="first_start",
    )
    return joined_df.filter("last_start >= earliest AND first_start <= latest").select(
        *RETRY_EPISODES.primary_key
    )


def track_retries(
    source: str,
    files: DataFrame,
    store: TableStore,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Sessionize each file path's runs into retry episodes by start time. A late run can merge two episodes.

    Spark's session windows would need a watermark, and would sort all runs of a hot key in one task. Instead, runs
    are pre-aggregated into time buckets as wide as the gap, since runs in one bucket must share an episode. This
    limits each path to a few dozen rows per day, regardless of how many runs it has.
    """

    def process_batch(tx: Transaction, runs_df: DataFrame) -> None:
        single_runs_df = with_file_column(
            runs_df, files, "file_name", "inner"
        ).selectExpr(
            "file_name",
            "process_start_time AS first_start",
            "process_start_time AS last_start",
            "1 AS attempts",
            "int(count_of_processed_records = 0) AS empty_runs",
            "count_of_processed_records > 0 AS ended_well",
            "processing_file_id AS last_run_id",
        )
        epoch_seconds = seconds_between(
            expr("TIMESTAMP_NTZ '1970-01-01'"), col("first_start")
        )
        buckets_df = materialize(
            _combine_episodes(
                single_runs_df, floor(epoch_seconds / (60 * RETRY_GAP_MINUTES))
            )
        )
        partial_episodes_df = buckets_df.unionByName(
            tx.delete(
                RETRY_EPISODES,
                _find_candidate_episode_keys(tx.read(RETRY_EPISODES), buckets_df),
            )
        )

        window = Window.partitionBy("file_name").orderBy("first_start")
        max_previous_start = F.max("last_start").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_after_gap = col("first_start") > max_previous_start + expr(
            f"INTERVAL {RETRY_GAP_MINUTES} MINUTES"
        )
        flagged_df = partial_episodes_df.withColumn("after_gap", is_after_gap)
        numbered_df = flagged_df.withColumn(
            "episode", count_if("after_gap").over(window)
        )
        tx.append(RETRY_EPISODES, _combine_episodes(numbered_df, col("episode")))

    runs_df = read_table_stream(store.spark, source, RUNS, pace)
    runs_df = runs_df.select(
        "processing_file_id",
        "file_id",
        "process_start_time",
        "count_of_processed_records",
    )
    return start_stream_to_store(runs_df, store, "track_retries", process_batch, pace)


def track_error_rates(
    run_source: str,
    error_source: str,
    store: TableStore,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join the run log to the error log and maintain hourly totals.

    Both streams are aggregated per run, so errors that arrive before their run share a single row of state.
    """

    def to_deltas(run_totals_df: DataFrame, sign: int) -> DataFrame:
        return run_totals_df.filter("hour_start IS NOT NULL").selectExpr(
            "hour_start",
            f"{sign} AS run_count",
            f"{sign} * int(error_records > 0) AS runs_with_errors",
            f"{sign} * records_read AS records_read",
            f"{sign} * error_records AS error_records",
        )

    def process_batch(tx: Transaction, events_df: DataFrame) -> None:
        previous_df = tx.delete(
            RUN_TALLIES, events_df.select("processing_file_id").distinct()
        )
        run_totals_df = (
            previous_df.unionByName(events_df)
            .groupBy("processing_file_id")
            .agg(
                F.max("hour_start").alias("hour_start"),
                F.sum("records_read").alias("records_read"),
                F.sum("error_records").alias("error_records"),
            )
        )
        updated_df = tx.append(RUN_TALLIES, run_totals_df)
        add_to_totals(
            tx,
            HOURLY_ERRORS,
            to_deltas(updated_df, 1).unionByName(to_deltas(previous_df, -1)),
        )

    runs_df = read_table_stream(store.spark, run_source, RUNS, pace).select(
        "processing_file_id",
        hour_start("process_start_time").alias("hour_start"),
        col("initial_count_of_records").alias("records_read"),
        lit(0).alias("error_records"),
    )
    errors_df = read_table_stream(store.spark, error_source, RECORD_ERRORS, pace)
    events_df = runs_df.unionByName(
        errors_df.selectExpr("processing_file_id", "1 AS error_records"),
        allowMissingColumns=True,
    )
    return start_stream_to_store(
        events_df, store, "track_error_rates", process_batch, pace
    )


def compute_hourly_error_rates(snapshot: Snapshot) -> DataFrame:
    """Return the hourly totals with the ratio of error records to records read."""
    error_rate_sql = (
        "if(records_read > 0, error_records / records_read, NULL) AS error_rate"
    )
    return snapshot.read(HOURLY_ERRORS).selectExpr("*", error_rate_sql)
