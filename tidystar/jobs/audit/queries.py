"""Named queries that run audit jobs and reports on a data directory. Jobs that modify tables use a scratch copy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidystar.jobs.audit import categories, error_log, reports, upkeep
from tidystar.models.audit import (
    AUDIT_MODEL,
    CATEGORIES,
    COLUMN_ERRORS,
    FILES,
    MESSAGES,
    RECORD_ERRORS,
    RUNS,
)
from tidystar.models.inbox import INBOX_FILES
from tidystar.sources.store import TableStore
from tidystar.sources.tables import load_all

RETAIN_FROM = datetime(2023, 1, 1)


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all stored category ids matching the category names in the inbox."""
    return categories.find_categories(
        *load_all(spark, data_dir, INBOX_FILES, CATEGORIES)
    )


def category_get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable id to each category name in the inbox, inserting any new categories."""
    store = TableStore.copy_of(spark, data_dir, CATEGORIES)
    return categories.get_or_create_categories(
        store, *load_all(spark, data_dir, INBOX_FILES)
    )


def register_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the inbox files under their categories, continuing the existing id sequence."""
    store = TableStore.copy_of(spark, data_dir, CATEGORIES, FILES)
    return categories.register_deliveries(
        store, *load_all(spark, data_dir, INBOX_FILES)
    )


def category_duplicate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate categories and return each file with its resulting category."""
    return categories.merge_duplicate_categories(
        TableStore.copy_of(spark, data_dir, CATEGORIES, FILES)
    )


def audit_store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the full audit trail into an empty store and summarize its contents."""
    store = TableStore.scratch(spark)
    upkeep.import_trail(
        store,
        dict(zip(AUDIT_MODEL.tables, load_all(spark, data_dir, *AUDIT_MODEL.tables))),
    )
    return upkeep.summarize_trail(store.snapshot())


def audit_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge runs from before 2023 with their errors and files, and count the deleted rows."""
    store = TableStore.copy_of(
        spark, data_dir, FILES, RUNS, RECORD_ERRORS, COLUMN_ERRORS
    )
    return upkeep.purge_runs(store, before=RETAIN_FROM)


def run_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's error counts from the error log."""
    return error_log.update_error_counts(
        TableStore.copy_of(spark, data_dir, RUNS, RECORD_ERRORS, COLUMN_ERRORS)
    )


def error_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each column error to its message, run, file and category."""
    tables = load_all(
        spark, data_dir, COLUMN_ERRORS, RECORD_ERRORS, MESSAGES, RUNS, FILES, CATEGORIES
    )
    return error_log.trace_errors(*tables)


def frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three invalid values that affect the most rows per column and error code."""
    return error_log.rank_bad_values(
        *load_all(spark, data_dir, COLUMN_ERRORS, RECORD_ERRORS)
    )


def files_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the input paths that need to be reprocessed."""
    return reports.find_paths_to_retry(*load_all(spark, data_dir, FILES, RUNS))


def audit_unpaired_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file registrations that don't have exactly one run."""
    return reports.find_unpaired_files(*load_all(spark, data_dir, FILES, RUNS))


def audit_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load volume, empty runs and run durations per category and day."""
    return reports.aggregate_daily_volumes(
        *load_all(spark, data_dir, RUNS, FILES, CATEGORIES)
    )


def audit_overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs that could have overwritten each other's output."""
    return reports.overlapping_runs(*load_all(spark, data_dir, RUNS, FILES))


def audit_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose input record count is far above or below the baseline for their path."""
    return reports.detect_volume_anomalies(*load_all(spark, data_dir, RUNS, FILES))


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's duration with the expected duration for its category and input size."""
    return reports.compute_run_slowdowns(*load_all(spark, data_dir, RUNS, FILES))
