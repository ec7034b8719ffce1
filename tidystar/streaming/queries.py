"""Queries that run the streaming jobs until all available files in a data directory are processed."""

import re

from pyspark.sql import DataFrame, SparkSession

from tidystar.models.audit import FILES, RECORD_ERRORS, RUNS
from tidystar.models.crime import CRIME_INCIDENTS
from tidystar.models.inbox import INBOX_FILES
from tidystar.models.parking import METER_INVENTORY
from tidystar.models.social import SOCIAL_SURVEY
from tidystar.models.spec import Table
from tidystar.models.traffic import TRAFFIC_CRASHES
from tidystar.plans.workspace import new_scratch_path
from tidystar.sources.csv import clean_output_path, export_csv
from tidystar.sources.store import TableStore
from tidystar.sources.tables import load, table_path
from tidystar.streaming import answers, deliveries, reports, run_log


def _source_glob(data_dir: str, table: Table) -> str:
    """Return a table's path as a glob pattern, so that a file stream accepts a single file or a directory."""
    return re.sub(r"\.parquet$", ".{parquet}", table_path(data_dir, table))


def stream_inbox_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process and audit each inbox file as it arrives, and return the daily totals per category."""
    store = TableStore.scratch(spark)
    deliveries.watch_inbox(
        _source_glob(data_dir, INBOX_FILES), store
    ).awaitTermination()
    return store.read(deliveries.DAILY_DELIVERIES)


def stream_parking_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the meter feed as a stream of raw CSV files, and return the clean output."""
    source = export_csv(load(spark, data_dir, METER_INVENTORY), METER_INVENTORY)
    deliveries.watch_meter_files(
        source, clean_output_path(source), TableStore.scratch(spark)
    ).awaitTermination()
    return deliveries.read_clean_meters(spark, clean_output_path(source))


def stream_social_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the answers as they arrive, and return each fact's dimension values and keys."""
    store = TableStore.scratch(spark)
    answers.normalize_answers(
        _source_glob(data_dir, SOCIAL_SURVEY), store
    ).awaitTermination()
    return answers.read_facts_with_dimensions(store.snapshot()).select(
        "row_id",
        "gender",
        "age_group",
        "gender_id",
        "age_group_id",
        "country_id",
        "platform_id",
    )


def stream_survey_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming answers to the clean or quarantine table, and return the error rates per rule."""
    store = TableStore.scratch(spark)
    answers.validate_answers(
        _source_glob(data_dir, SOCIAL_SURVEY), store
    ).awaitTermination()
    return answers.compute_rule_error_rates(store.snapshot())


def stream_crime_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated police records, regardless of how often or how late duplicates arrive."""
    target = new_scratch_path(spark, "records")
    checkpoint = new_scratch_path(spark, "checkpoint")
    reports.deduplicate_police_records(
        spark, _source_glob(data_dir, CRIME_INCIDENTS), target, checkpoint
    ).awaitTermination()
    return spark.read.schema(reports.DISTINCT_POLICE_RECORDS.ddl).parquet(target)


def stream_crash_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily casualty totals per district, accounting for revised reports."""
    store = TableStore.scratch(spark)
    reports.total_casualties(
        _source_glob(data_dir, TRAFFIC_CRASHES), store
    ).awaitTermination()
    return store.read(reports.DAILY_CASUALTIES)


def stream_retry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each file path's runs into retry episodes, and report whether each ended in success."""
    store = TableStore.scratch(spark)
    run_log.track_retries(
        _source_glob(data_dir, RUNS), load(spark, data_dir, FILES), store
    ).awaitTermination()
    return store.read(run_log.RETRY_EPISODES).drop("last_run_id")


def stream_run_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly error rates from the run log and error log streams."""
    store = TableStore.scratch(spark)
    run_log.track_error_rates(
        _source_glob(data_dir, RUNS), _source_glob(data_dir, RECORD_ERRORS), store
    ).awaitTermination()
    return run_log.compute_hourly_error_rates(store.snapshot())
