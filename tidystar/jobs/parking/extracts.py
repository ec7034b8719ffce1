"""Derive the current meter table, change records and status history from successive full extracts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    lag,
    lead,
    lit,
    struct,
    try_element_at,
)

from tidystar.functions.text import concat_matching_labels
from tidystar.jobs.parking.model import QUARANTINE
from tidystar.models.parking import METER_INVENTORY
from tidystar.models.spec import Field, Table
from tidystar.operators.increments import (
    apply_batches,
    list_batch_dates,
    merge_versions,
)
from tidystar.operators.ordering import with_bounded_window_columns
from tidystar.operators.ranking import latest_per_key
from tidystar.operators.rules import not_null, split_valid_invalid
from tidystar.plans.concurrency import run_concurrently
from tidystar.sources.store import Snapshot, TableStore, Transaction

MERGE_JOB = "merge_meter_extracts"

CURRENT_METERS = Table(
    "current_meters",
    (
        *METER_INVENTORY.pick(*METER_INVENTORY.data_columns, "row_id"),
        Field("first_batch", "date"),
        Field("last_batch", "date"),
    ),
    ("objectid",),
)

# These timestamps change with every extract, even when the meter is unchanged.
_EXTRACT_TIMESTAMP_COLUMNS = ("data_as_of", "data_loaded_at")


def _merge(tx: Transaction, rows: DataFrame) -> None:
    valid, invalid = split_valid_invalid(rows, [not_null("objectid")])
    incoming = valid.selectExpr(
        "*", "batch_date AS first_batch", "batch_date AS last_batch"
    ).drop("batch_date")

    def upsert() -> None:
        versions = tx.delete(
            CURRENT_METERS, incoming.select("objectid").distinct()
        ).unionByName(incoming)
        batch_range_aggs = {"first_batch": F.min, "last_batch": F.max}
        tx.append(
            CURRENT_METERS,
            merge_versions(
                versions, "objectid", ["data_as_of", "row_id"], batch_range_aggs
            ),
        )

    run_concurrently(tx.spark, upsert, lambda: tx.append(QUARANTINE, invalid))


def merge_extracts(
    store: TableStore, inventory: DataFrame, increments: int = 1
) -> None:
    """Upsert extracts into the current meter table by latest ``data_as_of``, so stale rows never replace newer ones."""
    apply_batches(store, MERGE_JOB, inventory, _merge, increments)


def current_meters(snapshot: Snapshot) -> DataFrame:
    """Return the merged meters. Meters missing from the latest extract are kept and flagged as ``retired``."""
    latest_batch = lit(max(snapshot.progress(MERGE_JOB, {}), default=None)).cast("date")
    return snapshot.read(CURRENT_METERS).withColumn(
        "retired", col("last_batch") < latest_batch
    )


def diff_extracts(inventory: DataFrame) -> DataFrame:
    """Return the meters added, removed or changed between consecutive extracts, with the changed columns.

    Meters are first deduplicated within each extract, so window partition size is bounded by the number of extracts.
    """
    tracked_columns = [
        name
        for name in METER_INVENTORY.data_columns
        if name not in ("objectid", *_EXTRACT_TIMESTAMP_COLUMNS)
    ]
    batch_dates = lit(list_batch_dates(inventory)).cast("array<date>")
    states = latest_per_key(
        inventory.filter("objectid IS NOT NULL"), ["objectid", "batch_date"], ["row_id"]
    ).select(
        "objectid",
        array_position(batch_dates, col("batch_date")).cast("int").alias("extract_no"),
        expr(f"struct({', '.join(tracked_columns)})").alias("now"),
    )
    meter_window = Window.partitionBy("objectid").orderBy("extract_no")
    window_columns = {
        "earlier": lag("now").over(meter_window),
        "was_there": lag("extract_no")
        .over(meter_window)
        .eqNullSafe(col("extract_no") - 1),
        "stays": lead("extract_no")
        .over(meter_window)
        .eqNullSafe(col("extract_no") + 1),
    }
    changed_columns = concat_matching_labels(
        {
            name: f"was_there AND NOT now.{name} <=> earlier.{name}"
            for name in tracked_columns
        }
    )
    events_sql = """stack(2,
        extract_no, CASE WHEN NOT was_there THEN 'added' WHEN differing IS NOT NULL THEN 'changed' END, differing,
        extract_no + 1, if(stays, NULL, 'removed'), NULL) AS (extract_no, change_type, changed_columns)"""
    return (
        states.withColumns(window_columns)
        .withColumn("differing", changed_columns)
        .selectExpr("objectid", events_sql)
        .withColumn("batch_date", try_element_at(batch_dates, "extract_no"))
        .filter("change_type IS NOT NULL AND batch_date IS NOT NULL")
        .select("batch_date", "objectid", "change_type", "changed_columns")
    )


def build_status_history(inventory: DataFrame) -> DataFrame:
    """Build each meter's SCD Type 2 status history, ordered by ``data_as_of`` regardless of the source extract.

    Only boundary observations, which start a period or end a meter's history, are kept. Each period extends to
    the next boundary, and its observation count is derived from the difference in their positions.
    """
    valid = inventory.filter("objectid IS NOT NULL AND data_as_of IS NOT NULL")
    observations = latest_per_key(valid, ["objectid", "data_as_of"], ["row_id"])
    observations = observations.select("objectid", "data_as_of", "active_meter_flag")

    def flag_boundaries(window: WindowSpec) -> dict[str, Column]:
        status = struct("active_meter_flag")
        return {
            "starts": ~lag(status).over(window).eqNullSafe(status),
            "is_last": lead("data_as_of").over(window).isNull(),
        }

    def get_next_boundary(window: WindowSpec) -> dict[str, Column]:
        return {"next": lead(struct("starts", "data_as_of", "position")).over(window)}

    flagged = with_bounded_window_columns(
        observations, ["objectid"], ["data_as_of"], 1, flag_boundaries, "position"
    )
    periods = with_bounded_window_columns(
        flagged.filter("starts OR is_last"),
        ["objectid"],
        ["position"],
        1,
        get_next_boundary,
    )
    return periods.filter("starts").selectExpr(
        "objectid",
        "data_as_of AS valid_from",
        "if(next.starts, next.data_as_of, NULL) AS valid_to",
        "active_meter_flag",
        "coalesce(next.position - position + int(NOT next.starts), 1) AS observations",
    )
