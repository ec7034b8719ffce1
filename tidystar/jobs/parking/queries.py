"""Entry points that run the parking jobs and reports on a data directory. All writes go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from tidystar.jobs.parking import cleaning, extracts, model, reports, streets
from tidystar.models.parking import METER_INVENTORY, STREETS
from tidystar.sources.csv import export_csv
from tidystar.sources.store import TableStore
from tidystar.sources.tables import load


def parking_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the meter feed as a raw CSV, run the audited cleaning job on it and return the cleaned rows."""
    source = export_csv(load(spark, data_dir, METER_INVENTORY), METER_INVENTORY)
    return cleaning.clean_meter_file(spark, source, TableStore.scratch(spark))


def parking_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parking model, and return each stored meter with its street."""
    store = TableStore.scratch(spark)
    model.load_parking_model(store, load(spark, data_dir, METER_INVENTORY))
    return model.read_meters_with_streets(store.snapshot())


def meter_extract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extracts in two chronological increments and return the current meter table."""
    store = TableStore.scratch(spark)
    extracts.merge_extracts(store, load(spark, data_dir, METER_INVENTORY), increments=2)
    return extracts.current_meters(store.snapshot())


def meter_extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive full extracts into a change feed of added, removed and changed meters."""
    return extracts.diff_extracts(load(spark, data_dir, METER_INVENTORY))


def meter_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's status history as validity intervals."""
    return extracts.build_status_history(load(spark, data_dir, METER_INVENTORY))


def street_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets whose meter rows have conflicting names, centre lines or orientations."""
    return streets.find_attribute_conflicts(load(spark, data_dir, METER_INVENTORY))


def street_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streets from the extracts into the stored dimension, so that meters load without orphan keys."""
    return streets.upsert_streets(
        TableStore.copy_of(spark, data_dir, STREETS),
        load(spark, data_dir, METER_INVENTORY),
    )


def street_restricted_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unreferenced streets and report referenced ones as refused, like ``ON DELETE RESTRICT``."""
    store = TableStore.copy_of(spark, data_dir, STREETS)
    return streets.delete_unused_streets(store, load(spark, data_dir, METER_INVENTORY))


def meter_status_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count meters by extract, district, street type and status."""
    return reports.count_meters_by_district_and_status(
        load(spark, data_dir, METER_INVENTORY)
    )


def meter_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a canonical id to each group of meters linked by shared posts or parking spaces."""
    return reports.build_meter_identity_groups(load(spark, data_dir, METER_INVENTORY))
