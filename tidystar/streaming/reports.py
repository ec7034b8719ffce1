"""Streaming jobs for police and collision reports, which can be duplicated, revised or out of order."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidystar.functions.convert import convert
from tidystar.functions.records import record_digest
from tidystar.jobs.traffic.model import VERSION_COLUMNS, get_primary_reports
from tidystar.jobs.traffic.reports import with_casualties
from tidystar.models.crime import CRIME_INCIDENTS
from tidystar.models.spec import Field, Table
from tidystar.models.traffic import TRAFFIC_CRASHES
from tidystar.session import apply_default_conf
from tidystar.sources.store import TableStore, Transaction
from tidystar.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    add_to_totals,
    start_stream_to_store,
    read_table_stream,
)

DISTINCT_POLICE_RECORDS = Table(
    "distinct_police_records", CRIME_INCIDENTS.pick(*CRIME_INCIDENTS.data_columns)
)

_NUM_SALTS = 256

_DAILY_KEY_FIELDS = (Field("collision_date", "date"), Field("police_district"))
_CASUALTY_FIELDS = (Field("killed", "bigint"), Field("injured", "bigint"))

COUNTED_CASES = Table(
    "counted_cases",
    (
        *TRAFFIC_CRASHES.pick("case_id", *VERSION_COLUMNS),
        *_DAILY_KEY_FIELDS,
        *_CASUALTY_FIELDS,
    ),
    ("case_id",),
)

DAILY_CASUALTIES = Table(
    "daily_casualties",
    (*_DAILY_KEY_FIELDS, Field("collisions", "bigint"), *_CASUALTY_FIELDS),
    ("collision_date", "police_district"),
)


def deduplicate_police_records(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the first occurrence of each distinct record to the Parquet directory ``target``.

    The state holds one digest per record and never expires, because a duplicate can arrive at any time. Records
    are deduplicated locally before the shuffle, so a heavily duplicated record doesn't cause partition skew.
    State is kept on disk unless the session already configures a state store.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    records_df = read_table_stream(
        apply_default_conf(spark), source, CRIME_INCIDENTS, pace
    )
    records_df = records_df.withColumn(
        "digest", record_digest(DISTINCT_POLICE_RECORDS.types)
    )
    deduplicated_df = (
        records_df.mapInArrow(deduplicate_batches, records_df.schema)
        .dropDuplicates(["digest"])
        .select(*DISTINCT_POLICE_RECORDS.columns)
    )
    return pace.start(
        deduplicated_df.writeStream.format("parquet").option("path", str(target)),
        str(checkpoint),
    )


def total_casualties(
    source: str, store: TableStore, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain collision and casualty totals per day and district, using the latest report for each case.

    Each case's contribution is stored so that a newer report can retract it, even if the date changes.
    """

    def to_deltas(cases_df: DataFrame, sign: int) -> DataFrame:
        delta_exprs = (
            f"{sign} AS collisions",
            f"{sign} * killed AS killed",
            f"{sign} * injured AS injured",
        )
        return cases_df.selectExpr(*DAILY_CASUALTIES.primary_key, *delta_exprs)

    def process_batch(tx: Transaction, reports_df: DataFrame) -> None:
        previous_df = tx.delete(COUNTED_CASES, reports_df.select("case_id").distinct())
        updated_df = tx.append(
            COUNTED_CASES, get_primary_reports(previous_df.unionByName(reports_df))
        )
        add_to_totals(
            tx,
            DAILY_CASUALTIES,
            to_deltas(updated_df, 1).unionByName(to_deltas(previous_df, -1)),
        )

    reports_df = (
        with_casualties(read_table_stream(store.spark, source, TRAFFIC_CRASHES, pace))
        .filter("case_id IS NOT NULL")
        .withColumn(
            "collision_date",
            convert("collision_datetime", "timestamp_ntz").cast("date"),
        )
        .select(*COUNTED_CASES.columns)
    )
    return start_stream_to_store(
        reports_df, store, "total_casualties", process_batch, pace
    )
