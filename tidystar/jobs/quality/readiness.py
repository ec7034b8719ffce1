"""Build draft model tables from the feeds without rejecting rows or converting types.

Validating these drafts shows how many rows violate each constraint before anything is published. Existing feed
ids are used in place of generated surrogate keys, which avoids a sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tidystar.functions.text import normalize_name
from tidystar.jobs.crime import model as crime
from tidystar.jobs.parking import model as parking
from tidystar.jobs.traffic import model as traffic
from tidystar.models.crime import CRIME_MODEL, INCIDENT, LOCATION, LOCATION_KEY
from tidystar.models.parking import PARKING_METER, PARKING_MODEL, STREETS
from tidystar.models.spec import Table
from tidystar.operators.constraints import (
    build_constraint_report,
    with_source_key_check,
)
from tidystar.operators.ranking import first_per_key, latest_per_key
from tidystar.plans.workspace import materialize


def _null_key_discriminator(key: str) -> Column:
    """Return ``row_id`` where the key is null, so that each null-key row survives deduplication and is counted."""
    return expr(f"if({key} IS NULL, row_id, NULL)")


def build_parking_draft(
    inventory: DataFrame, streets: DataFrame
) -> dict[Table, DataFrame]:
    """Return the latest row per meter, the stored streets, and the other dimensions derived from the meters."""
    meters = materialize(
        latest_per_key(
            inventory, ["objectid", _null_key_discriminator("objectid")], ["row_id"]
        )
    )
    return {**parking.build_dimensions(meters), STREETS: streets, PARKING_METER: meters}


def build_crime_draft(reports: DataFrame) -> dict[Table, DataFrame]:
    """Build the draft incident and location tables from the first report of each incident."""
    first_reports = materialize(
        first_per_key(
            reports,
            [normalize_name("incident_num"), _null_key_discriminator("incident_num")],
            ["row_id"],
        )
    )
    locations = materialize(
        first_reports.groupBy(*LOCATION_KEY).agg(F.min("row_id").alias("location_id"))
    )
    incidents = crime.build_incidents(first_reports, locations).withColumn(
        "incident_id", col("row_id")
    )
    return {LOCATION: crime.with_location_wkt(locations), INCIDENT: incidents}


def build_traffic_draft(reports: DataFrame) -> dict[Table, DataFrame]:
    """Build the eight draft traffic tables, leaving manually entered columns as strings."""
    latest_reports = materialize(
        latest_per_key(
            reports,
            ["case_id", _null_key_discriminator("case_id")],
            traffic.VERSION_COLUMNS,
        )
    )
    keyed_reports = reports.filter("case_id IS NOT NULL")
    return traffic.build_model_tables(
        keyed_reports,
        latest_reports.withColumn("collision_id", col("row_id")),
        convert_text=False,
    )


def build_parking_report(inventory: DataFrame, streets: DataFrame) -> DataFrame:
    """Build the parking constraint report. A meter duplicated within one extract violates the primary key."""
    report = build_constraint_report(
        PARKING_MODEL, build_parking_draft(inventory, streets)
    )
    return with_source_key_check(
        report, PARKING_METER, "objectid", inventory, "batch_date"
    )


def build_crime_report(reports: DataFrame) -> DataFrame:
    """Build the crime constraint report. Every row with a duplicated incident number counts as a violation."""
    report = build_constraint_report(CRIME_MODEL, build_crime_draft(reports))
    return with_source_key_check(report, INCIDENT, "incident_num", reports)
