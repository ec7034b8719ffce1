"""Entry points that run the collision jobs and reports on a data directory. All writes go to scratch storage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidystar.jobs.traffic import model, reports, severity
from tidystar.models.crime import CRIME_INCIDENTS
from tidystar.models.parking import METER_INVENTORY
from tidystar.models.traffic import TYPE_OVERRIDES, TRAFFIC_CRASHES
from tidystar.plans.workspace import materialize
from tidystar.sources.store import TableStore
from tidystar.sources.tables import load

RETAIN_FROM = datetime(2023, 1, 1)


def _load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, TRAFFIC_CRASHES)


def _build_loaded_store(spark: SparkSession, data_dir: str) -> TableStore:
    store = TableStore.scratch(spark)
    model.load_traffic_model(store, _load_reports(spark, data_dir))
    return store


def conform_crash_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the manually entered columns to their declared types and list those that failed to convert."""
    return model.conform_reports(
        _load_reports(spark, data_dir).select("row_id", *TYPE_OVERRIDES)
    )


def traffic_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the traffic model and return each stored collision with its child row counts."""
    return model.collisions_with_child_counts(
        _build_loaded_store(spark, data_dir).snapshot()
    )


def traffic_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model, cascade-delete collisions from before 2023, and return per-table deletion counts."""
    return model.delete_collisions(
        _build_loaded_store(spark, data_dir), before=RETAIN_FROM
    )


def traffic_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batches in two chronological increments and return the stored parties."""
    store = TableStore.scratch(spark)
    model.merge_revisions(store, _load_reports(spark, data_dir), increments=2)
    return model.get_reported_parties(store.snapshot())


def traffic_model_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the reports into the eight tables and join them back to show that the model is lossless."""
    raw_reports = _load_reports(spark, data_dir)
    primary_reports = materialize(model.get_primary_reports(raw_reports)).withColumn(
        "collision_id", col("case_id")
    )
    return model.flatten(model.build_model_tables(raw_reports, primary_reports))


def crash_casualties_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate casualties by weather, road surface and lighting."""
    return reports.summarize_casualties_by_conditions(_load_reports(spark, data_dir))


def crash_violation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank violation groups by collision count within each year."""
    return reports.rank_violations(_load_reports(spark, data_dir))


def district_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crime incidents and collisions by district, weekday and hour."""
    return reports.build_weekday_hour_profile(
        load(spark, data_dir, CRIME_INCIDENTS), _load_reports(spark, data_dir)
    )


def crash_nearest_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest parking meter within 100 metres of each collision."""
    return reports.find_nearest_meters(
        _load_reports(spark, data_dir), load(spark, data_dir, METER_INVENTORY)
    )


def crash_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with multiple collisions into hotspots."""
    return reports.find_hotspots(_load_reports(spark, data_dir))


def crash_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each collision is severe, given its conditions."""
    return severity.score_severity(_load_reports(spark, data_dir))
