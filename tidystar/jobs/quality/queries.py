"""Entry points that run the data quality checks and profiles on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidystar.jobs.parking.cleaning import METER_STATUSES, STREET_TYPES
from tidystar.jobs.quality import checks, profiles, readiness
from tidystar.models.audit import AUDIT_MODEL
from tidystar.models.crime import CRIME_INCIDENTS
from tidystar.models.parking import METER_INVENTORY, STREETS
from tidystar.models.social import (
    COUNTRY_CODES,
    GENDER_CODES,
    PLATFORM_CODES,
    SOCIAL_SURVEY,
)
from tidystar.models.spec import Table
from tidystar.models.traffic import TRAFFIC_CRASHES, TRAFFIC_MODEL
from tidystar.operators.columns import union_all
from tidystar.operators.constraints import build_constraint_report
from tidystar.plans.concurrency import run_concurrently
from tidystar.sources.store import TableStore
from tidystar.sources.tables import load, load_all

FEEDS = (SOCIAL_SURVEY, METER_INVENTORY, CRIME_INCIDENTS, TRAFFIC_CRASHES)


def _load_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    return {table: load(spark, data_dir, table) for table in tables}


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows with a null in a column that their model requires."""
    feeds = _load_tables(spark, data_dir, METER_INVENTORY, TRAFFIC_CRASHES)
    return union_all(
        checks.find_missing_required_values(df, feed) for feed, df in feeds.items()
    )


def check_text_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw string values that exceed their column's declared width."""
    feeds = _load_tables(
        spark, data_dir, METER_INVENTORY, CRIME_INCIDENTS, TRAFFIC_CRASHES
    )
    return union_all(
        checks.find_width_violations(df, feed) for feed, df in feeds.items()
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows that violate the meter primary key within an extract, or incident number uniqueness."""
    meters, incidents = load_all(spark, data_dir, METER_INVENTORY, CRIME_INCIDENTS)
    violations = run_concurrently(
        spark,
        lambda: checks.find_duplicate_keys(
            meters, METER_INVENTORY, ["objectid", "batch_date"], is_primary=True
        ),
        lambda: checks.find_duplicate_keys(
            incidents, CRIME_INCIDENTS, ["incident_num"], is_primary=False
        ),
    )
    return union_all(violations)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys from raw meters to stored streets, and between the audit tables."""
    tables = _load_tables(
        spark, data_dir, METER_INVENTORY, STREETS, *AUDIT_MODEL.tables
    )
    foreign_keys = [
        (table.name, key.column, key.parent)
        for table in AUDIT_MODEL.tables
        for key in table.foreign_keys
    ]
    foreign_keys.append((METER_INVENTORY.name, "street_id", STREETS.name))
    return checks.find_orphan_keys(
        {table.name: df for table, df in tables.items()}, foreign_keys
    )


def all_models_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations for every type, width, not-null, unique and foreign key constraint on all 21 tables."""
    meters, streets, incidents, collisions = load_all(
        spark, data_dir, METER_INVENTORY, STREETS, CRIME_INCIDENTS, TRAFFIC_CRASHES
    )
    reports = run_concurrently(
        spark,
        lambda: readiness.build_parking_report(meters, streets),
        lambda: readiness.build_crime_report(incidents),
        lambda: build_constraint_report(
            TRAFFIC_MODEL, readiness.build_traffic_draft(collisions)
        ),
        lambda: build_constraint_report(
            AUDIT_MODEL, _load_tables(spark, data_dir, *AUDIT_MODEL.tables)
        ),
    )
    return union_all(reports)


def unmapped_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that code list and static dimension lookups map to null."""
    meters, responses = load_all(spark, data_dir, METER_INVENTORY, SOCIAL_SURVEY)
    meter_codes = {
        "on_offstreet_type": STREET_TYPES,
        "active_meter_flag": METER_STATUSES,
    }
    survey_codes = {
        "gender": GENDER_CODES,
        "country": COUNTRY_CODES,
        "primary_platform": PLATFORM_CODES,
    }
    return checks.find_unmapped_values(meters, meter_codes).unionByName(
        checks.find_unmapped_values(responses, survey_codes)
    )


def coordinate_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by coordinate quality category for each feed and batch."""
    meters, incidents, collisions = load_all(
        spark, data_dir, METER_INVENTORY, CRIME_INCIDENTS, TRAFFIC_CRASHES
    )
    summaries = [
        checks.summarize_coordinate_quality(
            meters, METER_INVENTORY, "latitude", "longitude"
        ),
        checks.summarize_coordinate_quality(
            incidents, CRIME_INCIDENTS, "latitude", "longitude"
        ),
        checks.summarize_coordinate_quality(
            collisions, TRAFFIC_CRASHES, "tb_latitude", "tb_longitude"
        ),
    ]
    return union_all(summaries)


def distinct_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, distinct and new records in every batch of the four feeds."""
    return profiles.count_records_by_batch(_load_tables(spark, data_dir, *FEEDS))


def meter_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and cardinality per meter column, to justify which columns cleaning drops."""
    return profiles.profile_columns(
        load(spark, data_dir, METER_INVENTORY), METER_INVENTORY
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every feed column, to identify candidate dimensions and keys."""
    feeds = _load_tables(spark, data_dir, *FEEDS)
    return union_all(
        profiles.estimate_column_cardinalities(df, feed) for feed, df in feeds.items()
    )


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's cumulative distinct record count from stored per-batch sketches."""
    store = TableStore.scratch(spark)
    profiles.sketch_new_batches(store, _load_tables(spark, data_dir, *FEEDS))
    return profiles.records_to_date(store.snapshot())
