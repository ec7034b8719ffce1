"""Load raw meter rows into the parking model. Raw input is required because cleaning drops columns the model uses."""

from pyspark.sql import DataFrame

from tidystar.models.parking import (
    DIMENSIONS,
    METER_INVENTORY,
    PARKING_METER,
    PARKING_MODEL,
    STREET_ATTRIBUTES,
    STREETS,
)
from tidystar.models.spec import Table, build_quarantine_table
from tidystar.operators import rules
from tidystar.operators.columns import conform_to_schema
from tidystar.operators.constraints import verify_keys
from tidystar.operators.joins import join_dimension
from tidystar.operators.ranking import first_per_key, latest_per_key
from tidystar.plans.concurrency import run_concurrently
from tidystar.sources.store import Snapshot, TableStore

QUARANTINE = build_quarantine_table(METER_INVENTORY)

LOAD_RULES = (
    rules.not_null("objectid"),
    rules.not_null("street_name"),
    rules.has_type("street_num", "int"),
    *rules.width_rules(METER_INVENTORY.fields),
)


def build_dimensions(meters: DataFrame) -> dict[Table, DataFrame]:
    """Build each dimension with one row per referenced key. Street conflicts resolve to the lowest ``objectid``."""
    dimensions = {}
    for table in DIMENSIONS:
        [key] = table.primary_key
        keyed_df = meters.filter(f"{key} IS NOT NULL")
        dim_df = (
            first_per_key(keyed_df, [key], ["objectid"])
            if table is STREETS
            else keyed_df.select(key).distinct()
        )
        dimensions[table] = conform_to_schema(dim_df, table)
    return dimensions


def load_parking_model(store: TableStore, inventory: DataFrame) -> None:
    """Overwrite the five model tables from the latest valid row per meter, verifying keys before the commit.

    Rows that fail validation are quarantined with their rejection reasons.
    """
    valid_df, invalid_df = rules.split_valid_invalid(inventory, LOAD_RULES)
    meters = conform_to_schema(
        latest_per_key(valid_df, ["objectid"], ["row_id"]), PARKING_METER
    )
    with store.transaction() as tx:
        run_concurrently(
            store.spark,
            lambda: tx.replace_all(build_dimensions(tx.replace(PARKING_METER, meters))),
            lambda: tx.replace(QUARANTINE, invalid_df),
        )
        verify_keys(tx, PARKING_MODEL)


def read_meters_with_streets(snapshot: Snapshot) -> DataFrame:
    """Return the stored meters joined to their street attributes, which are prefixed with ``dim_``."""
    streets = snapshot.read(STREETS).withColumnsRenamed(
        {name: f"dim_{name}" for name in STREET_ATTRIBUTES}
    )
    return join_dimension(
        snapshot.read(PARKING_METER), streets, "street_id", spread_by="objectid"
    )
