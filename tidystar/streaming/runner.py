"""Exactly-once ingestion of file streams into a table store.

Spark may replay a micro-batch after a restart. The batch ID is committed atomically with the batch's writes, so
replays are detected and skipped. No job sets a watermark, so late rows are processed like any others.
"""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidystar.models.spec import Table
from tidystar.plans.workspace import materialize, scratch_scope
from tidystar.sources.files import to_absolute_path, escaped
from tidystar.sources.store import TableStore, Transaction
from tidystar.sources.tables import nan_as_null


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch trigger settings. Without an ``interval``, the stream processes all available data and stops."""

    interval: str | None = None
    files_per_batch: int = 1000

    @property
    def source_options(self) -> dict[str, int]:
        return {"maxFilesPerTrigger": self.files_per_batch}

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        """Start a stream, or resume it from its checkpoint."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger_options)
            .option("checkpointLocation", checkpoint)
            .start()
        )


AVAILABLE_NOW = TriggerConfig()


def read_table_stream(
    spark: SparkSession, path: str, table: Table, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a stream of Parquet files from a directory or glob pattern."""
    return nan_as_null(
        spark.readStream.schema(table.ddl)
        .options(**trigger_config.source_options)
        .parquet(str(path))
    )


def start_stream_to_store(
    stream_df: DataFrame,
    store: TableStore,
    job: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Process each micro-batch in one transaction, in which ``tx.progress(job)`` is the batch ID."""

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.transaction() as tx:
            if batch_id > tx.progress(job, -1):
                tx.note_progress(job, batch_id)
                process_batch(tx, batch_df)

    return trigger_config.start(
        stream_df.writeStream.foreachBatch(process_batch_once),
        _checkpoint_path(store, job),
    )


def _checkpoint_path(store: TableStore, job: str) -> str:
    return f"{store.root}/_checkpoints/{job}"


def list_batch_files(store: TableStore, job: str, batch_id: int) -> list[str]:
    """List a micro-batch's input paths (at most ``files_per_batch``) for a job with a single file source.

    The paths are read from the source log in the checkpoint, since empty files produce no rows.
    """
    log_glob = f"{escaped(_checkpoint_path(store, job))}/sources/0/{{{batch_id},{batch_id}.compact}}"
    entries_df = (
        store.spark.read.schema("path string, batchId bigint")
        .json(log_glob)
        .filter(f"batchId = {batch_id}")
    )
    return [
        to_absolute_path(store.spark, unquote(entry.path))
        for entry in entries_df.collect()
    ]


def add_to_totals(tx: Transaction, table: Table, deltas_df: DataFrame) -> None:
    """Merge signed deltas into a totals table by primary key. Keys whose totals are all 0 are removed."""
    measure_columns = [name for name in table.columns if name not in table.primary_key]

    def sum_by_key(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*table.primary_key).agg(
            *(F.sum(name).alias(name) for name in measure_columns)
        )
        return totals_df.filter(" OR ".join(f"{name} != 0" for name in measure_columns))

    if not tx.is_unwritten(table):
        deltas_df = materialize(sum_by_key(deltas_df))
        deltas_df = deltas_df.unionByName(
            tx.delete(table, deltas_df.select(*table.primary_key))
        )
    tx.append(table, sum_by_key(deltas_df))
