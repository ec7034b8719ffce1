"""Feed profiling: record counts, new records, missing values and cardinality."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
)

from tidystar.functions.records import (
    comparable_text_sql,
    record_fingerprint,
    record_hash,
)
from tidystar.functions.text import sql_literals, missing_to_null_sql
from tidystar.models.spec import Field, Table
from tidystar.operators.columns import union_all
from tidystar.operators.increments import in_batches, note_applied, pending_batches
from tidystar.plans.concurrency import run_concurrently
from tidystar.plans.sizing import repartition_small_scan
from tidystar.sources.store import Snapshot, TableStore

# A HyperLogLog sketch with 2^n buckets has a standard error of 1.04 / 2^(n/2): 0.2% and 0.8% here.
RECORD_SKETCH_BITS = 18
COLUMN_SKETCH_BITS = 14

BATCH_SKETCHES = Table(
    "batch_sketches",
    (
        Field("table_name"),
        Field("batch_date", "date"),
        Field("records", "bigint"),
        Field("sketch", "binary"),
    ),
    ("table_name", "batch_date"),
)

_RECORD_KEY = ("high", "low", "table_name")

Feeds = Mapping[Table, DataFrame]


def count_records_by_batch(feeds: Feeds) -> DataFrame:
    """Count total, distinct and new records per feed and batch. A distinct record is new if no earlier batch has it.

    Duplicates are aggregated per batch first, so each window partition holds at most one row per batch.
    """
    fingerprints = union_all(
        df.select(
            *record_fingerprint(feed.data_columns), lit(feed.name), "batch_date"
        ).toDF(*_RECORD_KEY, "batch_date")
        for feed, df in feeds.items()
    )
    record_window = Window.partitionBy(*_RECORD_KEY)
    return (
        fingerprints.groupBy(*_RECORD_KEY, "batch_date")
        .agg(count("*").alias("copies"))
        .withColumn(
            "is_new", col("batch_date") == F.min("batch_date").over(record_window)
        )
        .groupBy("table_name", "batch_date")
        .agg(
            F.sum("copies").alias("record_count"),
            count("*").alias("distinct_records"),
            count_if("is_new").alias("new_records"),
        )
    )


def profile_columns(df: DataFrame, feed: Table) -> DataFrame:
    """Count missing values and distinct non-missing values per batch and data column."""
    columns = feed.data_columns
    values_sql = ", ".join(
        comparable_text_sql(name, feed.types[name]) for name in columns
    )
    unpivoted_df = repartition_small_scan(df, "row_id").selectExpr(
        "batch_date", f"posexplode(array({values_sql})) AS (column_no, value)"
    )
    return (
        unpivoted_df.groupBy("batch_date", "column_no", "value")
        .agg(count("*").alias("copies"))
        .withColumn("value", expr(missing_to_null_sql("value")))
        .groupBy(
            "batch_date",
            expr(f"array({sql_literals(columns)})[column_no]").alias("column_name"),
        )
        .agg(
            F.sum("copies").alias("record_count"),
            expr("sum(if(value IS NULL, copies, 0))").alias("missing_values"),
            count("value").alias("distinct_values"),
        )
        .withColumn("missing_share", col("missing_values") / col("record_count"))
        .withColumn("mostly_blank", 2 * col("missing_values") > col("record_count"))
    )


def estimate_column_cardinalities(df: DataFrame, feed: Table) -> DataFrame:
    """Return the non-null count and approximate distinct count of each data column. Only sketches are shuffled."""
    summaries_sql = ", ".join(
        f"named_struct('column_name', '{name}', 'filled_values', count({name}),"
        f" 'sketch', hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {COLUMN_SKETCH_BITS}))"
        for name in feed.data_columns
    )
    return (
        df.selectExpr(f"array({summaries_sql}) AS summaries")
        .selectExpr(f"'{feed.name}' AS table_name", "inline(summaries)")
        .withColumn(
            "distinct_estimate", least(hll_sketch_estimate("sketch"), "filled_values")
        )
        .drop("sketch")
    )


def sketch_new_batches(store: TableStore, feeds: Feeds) -> None:
    """Store a record count and a HyperLogLog sketch for each unprocessed batch."""
    with store.transaction() as tx:
        job_names = {feed: f"sketch:{feed.name}" for feed in feeds}
        pending = run_concurrently(
            store.spark,
            *(
                partial(pending_batches, tx, job_names[feed], feeds[feed])
                for feed in feeds
            ),
        )
        if not any(pending):
            return
        record_hashes = union_all(
            feeds[feed]
            .filter(in_batches(batches))
            .select(
                lit(feed.name).alias("table_name"),
                "batch_date",
                record_hash(feed.data_columns).alias("record"),
            )
            for feed, batches in zip(feeds, pending)
        )
        sketch = hll_sketch_agg("record", RECORD_SKETCH_BITS).alias("sketch")
        summaries = record_hashes.groupBy("table_name", "batch_date").agg(
            count("*").alias("records"), sketch
        )
        tx.append(BATCH_SKETCHES, summaries)
        for feed, batches in zip(feeds, pending):
            note_applied(tx, job_names[feed], batches)


def records_to_date(snapshot: Snapshot) -> DataFrame:
    """Return cumulative total and approximate distinct record counts per feed and batch, from stored sketches only."""
    cumulative_window = (
        Window.partitionBy("table_name")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    record_count = F.sum("records").over(cumulative_window)
    distinct_estimate = least(
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)),
        record_count,
    )
    return snapshot.read(BATCH_SKETCHES).select(
        "table_name",
        "batch_date",
        record_count.alias("records_to_date"),
        distinct_estimate.alias("distinct_to_date"),
    )
