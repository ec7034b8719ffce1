"""Clean meter extracts: drop sparse or unused columns and map two code columns to labels."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidystar.functions.codes import decode
from tidystar.jobs.audit.trail import Clock, utc_now
from tidystar.jobs.cleaning import clean_file
from tidystar.models.parking import METER_INVENTORY
from tidystar.operators.columns import drop_columns, require_columns
from tidystar.sources.store import TableStore

CATEGORY = "SanFrancisco"

# Columns dropped during cleaning, and labels for the street type and status codes.
UNUSED_COLUMNS = (
    "sensor_flag",
    "osp_id",
    "smart_meter_flag",
    "pco_beat",
    "old_rate_area",
    "parity_digit_position",
    "orientation",
    "legislation_ref",
    "legislation_dt",
    "meter_comments",
    "nfc_key",
    "spt_code",
    "data_as_of",
    "data_loaded_at",
)
STREET_TYPES = {"ON": "ON_STREET", "OFF": "OFF_STREET"}
METER_STATUSES = {
    "M": "Active",
    "T": "Temporarily Inactive",
    "P": "pay-by-license plate Pay-station",
    "L": "Legislated for future meter install",
    "U": "Unmetered",
}

# Source headers are the feed's column names in upper case, with these exceptions.
_IRREGULAR_HEADERS = {
    "meter_comments": "COMMENTS",
    "data_as_of": "data_as_of",
    "data_loaded_at": "data_loaded_at",
}


class CodeMapping(NamedTuple):
    """A mapping from a source code column to a target label column."""

    source: str
    target: str
    labels: Mapping[str, str]


class ColumnLayout(NamedTuple):
    """The columns to drop and decode for one header naming convention."""

    drops: tuple[str, ...]
    codes: tuple[CodeMapping, ...]

    @property
    def needs(self) -> tuple[str, ...]:
        return (*self.drops, *(code.source for code in self.codes))


FEED_LAYOUT = ColumnLayout(
    UNUSED_COLUMNS,
    (
        CodeMapping("on_offstreet_type", "on_offstreet_type_desc", STREET_TYPES),
        CodeMapping("active_meter_flag", "active_meter_flag_desc", METER_STATUSES),
    ),
)

SOURCE_LAYOUT = ColumnLayout(
    tuple(_IRREGULAR_HEADERS.get(name, name.upper()) for name in UNUSED_COLUMNS),
    tuple(
        CodeMapping(code.source.upper(), code.target.upper(), code.labels)
        for code in FEED_LAYOUT.codes
    ),
)


def clean_meters(meters: DataFrame) -> DataFrame:
    """Clean meter rows in either the feed or source layout. All rows are kept; unknown codes get a null label."""
    columns = set(meters.columns)
    layout = max(
        FEED_LAYOUT,
        SOURCE_LAYOUT,
        key=lambda candidate: len(columns.intersection(candidate.needs)),
    )
    require_columns(meters, layout.needs)
    label_columns = {
        code.target: decode(code.source, code.labels) for code in layout.codes
    }
    return drop_columns(meters, layout.drops).withColumns(label_columns)


def clean_meter_file(
    spark: SparkSession,
    source: str,
    audit: TableStore,
    category: str = CATEGORY,
    clock: Clock = utc_now,
) -> DataFrame:
    """Clean a raw meter CSV, write it to the clean zone, audit the run and return the written rows."""
    return clean_file(
        spark,
        source,
        category,
        audit,
        METER_INVENTORY.types,
        clean_meters,
        keeps_rows=True,
        clock=clock,
    )
