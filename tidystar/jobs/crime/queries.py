"""Entry points that run the crime jobs and reports on a data directory. All writes go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from tidystar.jobs.cleaning import clean_file
from tidystar.jobs.crime import categories, model, places, reports
from tidystar.models.crime import CRIME_INCIDENTS, LOCATION_KEY
from tidystar.operators.dimensions import derive_dimension
from tidystar.plans.workspace import materialize
from tidystar.sources.csv import export_csv
from tidystar.sources.store import TableStore
from tidystar.sources.tables import load

CATEGORY = "DeskReports"


def _load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, CRIME_INCIDENTS)


def custom_transform_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the base cleaning job, without a transform, on the police feed as a raw CSV."""
    source = export_csv(_load_reports(spark, data_dir), CRIME_INCIDENTS)
    return clean_file(
        spark, source, CATEGORY, TableStore.scratch(spark), CRIME_INCIDENTS.types
    )


def crime_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crime model, and return each stored incident with its location."""
    store = TableStore.scratch(spark)
    model.load_crime_model(store, _load_reports(spark, data_dir))
    return model.read_incidents_with_locations(store.snapshot())


def crime_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batches in two increments, oldest first, and return the stored incidents."""
    store = TableStore.scratch(spark)
    model.merge_reports(store, _load_reports(spark, data_dir), increments=2)
    return store.read(model.MERGED_INCIDENT).select(
        "incident_id",
        "incident_num",
        "category",
        "description",
        "resolution",
        "location_id",
        "row_count",
        "last_batch",
    )


def crime_district_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents, resolved cases and distinct locations per district, category and month."""
    return reports.aggregate_by_district_month(_load_reports(spark, data_dir))


def crime_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten locations by incident count in each district."""
    return reports.get_top_locations(_load_reports(spark, data_dir))


def crime_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of reporting delays, in months, for each month's incidents."""
    return reports.compute_reporting_delays(_load_reports(spark, data_dir))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent addresses in the feed, such as a station's default address."""
    return reports.find_frequent_addresses(_load_reports(spark, data_dir))


def crime_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories from the descriptions."""
    imputed = categories.impute_categories(_load_reports(spark, data_dir))
    return imputed.select(
        "row_id", "predicted_category", "filled_category", "was_filled"
    )


def crime_doubtful_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that are probably miscategorized, for review."""
    return categories.find_suspect_categories(_load_reports(spark, data_dir))


def location_fuzzy_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate locations by fuzzy matching, and return every report with its surviving location."""
    feed = _load_reports(spark, data_dir)
    locations = derive_dimension(feed, LOCATION_KEY, ["row_id"], "location_id")
    incidents = materialize(
        model.build_incidents(feed, locations).select(
            "row_id", "incident_num", "location_id"
        )
    )
    return places.merge_locations(locations, incidents, "row_id")
