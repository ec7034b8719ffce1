"""Full and incremental loads of police reports into the incident and location tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidystar.functions.geo import point_wkt
from tidystar.functions.text import normalize_name
from tidystar.functions.times import (
    clock_time_sql,
    combine_date_time,
    us_date_sql,
    weekday_name,
)
from tidystar.models.audit import LOAD_LOG, ErrorCode
from tidystar.models.crime import (
    CRIME_INCIDENTS,
    CRIME_MODEL,
    INCIDENT,
    LOCATION,
    LOCATION_KEY,
)
from tidystar.models.spec import (
    INGESTION_ORDER,
    Field,
    id_field,
    build_quarantine_table,
)
from tidystar.operators import rules
from tidystar.operators.constraints import verify_keys
from tidystar.operators.dimensions import derive_dimension, extend_dimension
from tidystar.operators.increments import apply_batches, merge_versions
from tidystar.operators.joins import join_dimension
from tidystar.operators.ordering import fill_missing_ids, number_rows
from tidystar.operators.ranking import first_per_key
from tidystar.plans.concurrency import run_concurrently
from tidystar.plans.workspace import materialize
from tidystar.sources.store import Snapshot, TableStore, Transaction

MERGE_JOB = "merge_police_reports"

QUARANTINE = build_quarantine_table(CRIME_INCIDENTS)

# A merged incident also stores its merge key, its report count, and the batch and row id of its latest report.
MERGED_INCIDENT = replace(
    INCIDENT,
    fields=(
        *INCIDENT.fields,
        Field("incident_key", required=True),
        Field("row_count", "bigint"),
        Field("last_batch", "date"),
        id_field("last_row_id"),
    ),
    unique=("incident_num", "incident_key"),
)

WIDTH_RULES = rules.width_rules(CRIME_INCIDENTS.fields)

TIME_RULES = tuple(
    rules.Rule(name, ErrorCode.TYPE, f"{name} IS NOT NULL AND {parse(name)} IS NULL")
    for name, parse in (
        ("incident_date", us_date_sql),
        ("incident_time", clock_time_sql),
    )
)


def _location_wkt() -> Column:
    return point_wkt("latitude", "longitude")


def with_location_wkt(locations: DataFrame) -> DataFrame:
    """Add ``location_wkt``."""
    return locations.withColumn("location_wkt", _location_wkt())


def build_incidents(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each report's timestamp, weekday and ``location_id``. The null-safe join also matches all-null locations."""
    incidents = reports.withColumn(
        "incident_datetime", combine_date_time("incident_date", "incident_time")
    )
    incidents = incidents.withColumn(
        "day_of_week", weekday_name(col("incident_datetime"))
    )
    location_dim = locations.select("location_id", *LOCATION_KEY)
    return join_dimension(
        incidents, location_dim, LOCATION_KEY, null_safe=True, spread_by="row_id"
    )


def load_crime_model(store: TableStore, reports: DataFrame) -> None:
    """Overwrite both tables using the first report per incident number, verifying keys before the commit.

    Reports with overlong text or a duplicate incident number are quarantined. Unparseable dates and times are
    logged and leave the timestamp null. Ids are assigned in ``row_id`` order, so they are stable across reruns.
    """
    valid_reports, invalid_reports = rules.split_valid_invalid(reports, WIDTH_RULES)
    first_reports = first_per_key(
        valid_reports, [normalize_name("incident_num")], ["row_id"]
    )
    deduplicated = number_rows(first_reports, ["row_id"], "incident_id")
    with store.transaction() as tx:

        def write_model() -> None:
            location_dim = derive_dimension(
                deduplicated, LOCATION_KEY, ["row_id"], "location_id"
            )
            locations = tx.replace(LOCATION, with_location_wkt(location_dim))
            tx.replace(
                INCIDENT,
                build_incidents(deduplicated, locations).select(*INCIDENT.columns),
            )

        def write_quarantine() -> None:
            rejected_ids = materialize(
                reports.select("row_id").join(
                    deduplicated.select("row_id"), "row_id", "anti"
                )
            )
            reason = lit(f"incident_num: {ErrorCode.DUPLICATE_KEY.label}")
            duplicates = valid_reports.join(rejected_ids, "row_id", "semi").withColumn(
                "reasons", reason
            )
            tx.replace(QUARANTINE, invalid_reports.unionByName(duplicates))

        run_concurrently(
            store.spark,
            write_model,
            write_quarantine,
            lambda: tx.replace(
                LOAD_LOG, rules.violations(deduplicated, TIME_RULES, keep=["row_id"])
            ),
        )
        verify_keys(tx, CRIME_MODEL)


def read_incidents_with_locations(snapshot: Snapshot) -> DataFrame:
    """Return the stored incidents joined to the location dimension."""
    return join_dimension(
        snapshot.read(INCIDENT),
        snapshot.read(LOCATION),
        "location_id",
        spread_by="incident_id",
    )


def _merge_incident_reports(
    existing_incidents: DataFrame, reports: DataFrame
) -> DataFrame:
    """Merge existing rows and new reports into one row per incident. New incidents have ingestion order but no id."""
    # min(identity) selects the existing row, whose null ingestion order sorts first, or else the earliest report.
    existing_incidents = existing_incidents.selectExpr(
        "*",
        "struct(date(NULL) AS batch_date, bigint(NULL) AS row_id, incident_id, incident_num) AS identity",
    ).drop("incident_id", "incident_num")
    reports = reports.selectExpr(
        "*",
        "struct(batch_date, row_id, bigint(NULL) AS incident_id, incident_num) AS identity",
        "1L AS row_count",
        "batch_date AS last_batch",
        "row_id AS last_row_id",
    )
    versions = existing_incidents.union(reports.select(*existing_incidents.columns))
    aggregations = {"identity": F.min, "row_count": F.sum}
    merged = merge_versions(
        versions, "incident_key", ["last_batch", "last_row_id"], aggregations
    )
    return merged.select("*", "identity.*").drop("identity")


def _merge(tx: Transaction, reports: DataFrame) -> None:
    accepted, rejected = rules.split_valid_invalid(
        reports, [rules.not_null("incident_num")]
    )
    accepted = accepted.withColumn("incident_key", normalize_name("incident_num"))
    latest_id = tx.latest_id(MERGED_INCIDENT)
    existing_incidents, *_ = run_concurrently(
        tx.spark,
        lambda: tx.delete(MERGED_INCIDENT, accepted.select("incident_key").distinct()),
        lambda: extend_dimension(
            tx,
            LOCATION,
            accepted,
            LOCATION_KEY,
            INGESTION_ORDER,
            location_wkt=_location_wkt(),
        ),
        lambda: tx.append(QUARANTINE, rejected),
    )
    merged = _merge_incident_reports(
        existing_incidents, build_incidents(accepted, tx.read(LOCATION))
    )
    incidents_with_ids = fill_missing_ids(
        merged, "incident_id", INGESTION_ORDER, after=latest_id
    )
    tx.append(MERGED_INCIDENT, incidents_with_ids.drop(*INGESTION_ORDER))


def merge_reports(store: TableStore, reports: DataFrame, increments: int = 1) -> None:
    """Upsert new report batches. An updated incident keeps its id and the original spelling of ``incident_num``."""
    apply_batches(store, MERGE_JOB, reports, _merge, increments)
