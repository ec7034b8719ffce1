"""Audit trail maintenance: import a trail into a store and purge expired runs."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, pmod, xxhash64

from tidystar.functions.times import timestamp_ntz_lit
from tidystar.models.audit import AUDIT_MODEL, COLUMN_ERRORS, FILES, RECORD_ERRORS, RUNS
from tidystar.models.spec import Table
from tidystar.operators.columns import union_all
from tidystar.operators.deletes import build_deletion_report
from tidystar.plans.concurrency import run_concurrently
from tidystar.sources.store import Snapshot, TableStore


def import_trail(
    store: TableStore, trail: Mapping[Table, DataFrame], num_batches: int = 2
) -> None:
    """Append an existing trail's six tables to a store, each hash-partitioned by id into ``num_batches`` writes.

    Tables are committed in dependency order, parents first, so an interrupted import never creates orphan rows.
    """

    def select_batch(table: Table, batch_index: int) -> DataFrame:
        return trail[table].filter(
            pmod(xxhash64(table.primary_key[0]), num_batches) == batch_index
        )

    with store.transaction() as tx:
        for table in AUDIT_MODEL.tables:
            tx.create(table)
    for level in AUDIT_MODEL.levels():
        for batch_index in range(num_batches):
            with store.transaction() as tx:
                tx.append_all(
                    {table: select_batch(table, batch_index) for table in level}
                )


def summarize_trail(snapshot: Snapshot) -> DataFrame:
    """Return each audit table's row count, distinct id count and latest id (the high-water mark for new ids)."""
    return union_all(
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {table.primary_key[0]}) AS distinct_ids",
            f"coalesce(max({table.primary_key[0]}), 0) AS latest_id",
        )
        for table in AUDIT_MODEL.tables
    )


def purge_runs(store: TableStore, before: datetime) -> DataFrame:
    """Delete runs that started before the cutoff, along with their errors and any file rows only they reference.

    All four tables are updated in one commit. Files that never had a run and existing orphan rows are retained.
    Returns each table's row counts before and after the purge.
    """
    snapshot_before = store.snapshot()
    with store.transaction() as tx:
        runs = tx.read(RUNS).withColumn(
            "is_old", col("process_start_time") < timestamp_ntz_lit(before)
        )
        old_runs = runs.filter("is_old").select("processing_file_id")
        old_files = (
            runs.groupBy("file_id")
            .agg(bool_and("is_old").alias("is_old"))
            .filter("is_old")
            .drop("is_old")
        )
        run_concurrently(
            tx.spark,
            lambda: tx.delete(
                COLUMN_ERRORS, tx.delete(RECORD_ERRORS, old_runs).select("record_id")
            ),
            lambda: tx.delete(RUNS, old_runs),
            lambda: tx.delete(FILES, old_files),
        )
    return build_deletion_report(
        snapshot_before, store.snapshot(), (FILES, RUNS, RECORD_ERRORS, COLUMN_ERRORS)
    )
