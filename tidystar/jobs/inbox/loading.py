"""Load delivered meter, police and collision files into the three models, mapping source headers to feed columns."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tidystar.functions.csv_text import header_indexes_sql
from tidystar.functions.text import normalize_name, missing_to_null_sql
from tidystar.jobs.crime import model as crime
from tidystar.jobs.inbox.parsing import data_records, parse_deliveries
from tidystar.jobs.parking import model as parking
from tidystar.jobs.traffic import model as traffic
from tidystar.models.audit import LOAD_LOG
from tidystar.models.crime import CRIME_INCIDENTS
from tidystar.models.parking import METER_INVENTORY, PARKING_METER
from tidystar.models.spec import Field, Table, id_field, build_quarantine_table
from tidystar.models.traffic import COLLISION, TRAFFIC_CRASHES
from tidystar.operators import rules
from tidystar.operators.columns import (
    conform_to_schema,
    union_all,
    with_column_no_inline,
)
from tidystar.operators.joins import join_dimension
from tidystar.operators.ordering import number_rows
from tidystar.plans.concurrency import run_concurrently
from tidystar.plans.workspace import materialize
from tidystar.sources.store import Snapshot, TableStore

_LINEAGE_FIELDS = (id_field("delivery_id"), id_field("record_no"))
_LOCATION_FIELDS = (
    Field("latitude", "double"),
    Field("longitude", "double"),
    Field("place"),
)

LOADED_RECORDS = Table(
    "loaded_records",
    (Field("model"), Field("record_key"), *_LINEAGE_FIELDS, *_LOCATION_FIELDS),
)
REJECTED_RECORDS = Table(
    "rejected_records",
    (Field("model"), *_LINEAGE_FIELDS, id_field("row_id"), Field("reasons")),
)
INVALID_VALUES = Table(
    "unfit_values", (Field("model"), *_LINEAGE_FIELDS, *LOAD_LOG.fields)
)
UNLOADED_FILES = Table(
    "unloaded_files", (id_field("delivery_id"), Field("file_path"), Field("reason"))
)


def _read_loaded_meters(stored: Snapshot, feed: DataFrame) -> DataFrame:
    valid_rows, _ = rules.split_valid_invalid(feed, parking.LOAD_RULES)
    source_row_ids = valid_rows.groupBy("objectid").agg(F.max("row_id").alias("row_id"))
    meters = stored.read(PARKING_METER).join(source_row_ids, "objectid")
    return meters.select("row_id", "objectid", "latitude", "longitude", "street_name")


def _read_loaded_incidents(stored: Snapshot, feed: DataFrame) -> DataFrame:
    valid_rows, _ = rules.split_valid_invalid(feed, crime.WIDTH_RULES)
    source_row_ids = valid_rows.groupBy(
        normalize_name("incident_num").alias("key")
    ).agg(F.min("row_id").alias("row_id"))
    incidents = crime.read_incidents_with_locations(stored).withColumn(
        "key", normalize_name("incident_num")
    )
    incidents = join_dimension(
        incidents, source_row_ids, "key", null_safe=True, spread_by=None
    )
    return incidents.select(
        "row_id", "incident_num", "latitude", "longitude", "address"
    )


def _read_loaded_collisions(stored: Snapshot, _: DataFrame) -> DataFrame:
    collisions = stored.read(COLLISION).join(
        stored.read("location"), "collision_id", "left"
    )
    return collisions.select(
        "lead_row_id", "case_id", "tb_latitude", "tb_longitude", "primary_rd"
    )


class _LoadTarget(NamedTuple):
    """A model to load. ``loaded`` returns each written row's source row id, key, latitude, longitude and place."""

    model: str
    key: str
    feed: Table
    load: Callable[[TableStore, DataFrame], None]
    loaded: Callable[[Snapshot, DataFrame], DataFrame]


# A file is routed to the first model whose key column appears in its header.
_LOAD_TARGETS = (
    _LoadTarget(
        "parking",
        "objectid",
        METER_INVENTORY,
        parking.load_parking_model,
        _read_loaded_meters,
    ),
    _LoadTarget(
        "crime",
        "incident_num",
        CRIME_INCIDENTS,
        crime.load_crime_model,
        _read_loaded_incidents,
    ),
    _LoadTarget(
        "traffic",
        "case_id",
        TRAFFIC_CRASHES,
        traffic.load_traffic_model,
        _read_loaded_collisions,
    ),
)


def get_model_store(store: TableStore, model: str) -> TableStore:
    """Return the store where :func:`load_deliveries` writes the ``parking``, ``crime`` or ``traffic`` tables."""
    return TableStore(store.spark, f"{store.root}/{model}")


def _assign_row_ids(files: DataFrame) -> DataFrame:
    """Return the records with a ``row_id`` in delivery order and their ``cells`` in the feed's column order."""
    cases = (
        f"WHEN '{target.model}' THEN {header_indexes_sql('header', target.feed.data_columns)}"
        for target in _LOAD_TARGETS
    )
    routed_files = files.filter("model IS NOT NULL").withColumn(
        "positions", expr(f"CASE model {' '.join(cases)} END")
    )
    records = data_records(
        routed_files, ["delivery_id", "model", "arrived_at", "positions"]
    )
    cells = f"transform(positions, position -> {missing_to_null_sql('get(fields, position)')}) AS cells"
    records = records.selectExpr(
        "model", "delivery_id", "record_no", "date(arrived_at) AS batch_date", cells
    )
    return number_rows(materialize(records), ["delivery_id", "record_no"], "row_id")


def _load_model(
    store: TableStore, records: DataFrame, target: _LoadTarget
) -> dict[Table, DataFrame]:
    """Load one model, and return its loaded records, rejected records and invalid values by ``row_id``."""
    model_store = get_model_store(store, target.model)
    column_names = target.feed.data_columns
    cells = (f"cells[{index}] AS {name}" for index, name in enumerate(column_names))
    raw_rows = records.filter(col("model") == target.model).selectExpr(
        "row_id", "batch_date", *cells
    )
    feed = materialize(conform_to_schema(raw_rows, target.feed))
    target.load(model_store, feed)

    loaded = target.loaded(model_store.snapshot(), feed).toDF(
        "row_id", "record_key", *(field.name for field in _LOCATION_FIELDS)
    )
    cast_types = {
        name: dtype
        for name, dtype in target.feed.types.items()
        if name in column_names and dtype != "string"
    }
    invalid_values = rules.violations(
        raw_rows, rules.conversion_rules(cast_types), keep=["row_id"]
    )
    return {
        LOADED_RECORDS: loaded.withColumn(
            "record_key", expr("upper(rtrim(string(record_key)))")
        ),
        REJECTED_RECORDS: model_store.read(build_quarantine_table(target.feed)).select(
            "row_id", "reasons"
        ),
        INVALID_VALUES: invalid_values.unionByName(model_store.read(LOAD_LOG)),
    }


def load_deliveries(store: TableStore, inbox: DataFrame) -> DataFrame:
    """Overwrite the three models with the readable deliveries, and return each loaded row's lineage.

    Headers are matched to feed columns regardless of order, case and underscores. Values that fail to cast become
    null. Each model is published with its rejected rows to its own store (see :func:`get_model_store`) once its keys
    are verified. ``store`` itself lists rejected records, invalid values and files that were unreadable or matched
    no model. The load is deterministic: the same deliveries always produce the same tables and ids.
    """
    cases = (
        f"WHEN {header_indexes_sql('header', [target.key])}[0] >= 0 THEN '{target.model}'"
        for target in _LOAD_TARGETS
    )
    files = with_column_no_inline(
        parse_deliveries(inbox), "model", expr(f"CASE {' '.join(cases)} END")
    )
    records = _assign_row_ids(files)
    results = run_concurrently(
        store.spark,
        *(partial(_load_model, store, records, target) for target in _LOAD_TARGETS),
    )

    reason = "if(readable, 'skipped', 'unreadable') AS reason"
    unloaded = files.filter("model IS NULL OR NOT readable")
    tables = {UNLOADED_FILES: unloaded.selectExpr("delivery_id", "file_path", reason)}
    for table in results[0]:
        tables[table] = (
            union_all(result[table] for result in results)
            .join(records, "row_id")
            .select(*table.columns)
        )
    store.retrying(lambda tx: tx.replace_all(tables))
    return store.read(LOADED_RECORDS)
