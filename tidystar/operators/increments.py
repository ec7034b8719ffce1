"""Incremental loads that apply each of a feed's dated batches to stored tables exactly once."""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from tidystar.functions.records import record_hash
from tidystar.sources.store import (
    ConcurrentWriteError,
    Snapshot,
    TableStore,
    Transaction,
)


class BatchChangedError(ValueError):
    """Raised when a batch's rows have changed since it was applied, so skipping it would lose data."""


class BatchFingerprint(NamedTuple):
    """A batch's row count and order-independent checksum (the sum of its row hashes)."""

    rows: int
    fingerprint: str


def _summarize_batches(feed: DataFrame, *aggregations: Column) -> dict[str, tuple]:
    """Collect each batch's row count and aggregates, keyed and sorted by ISO date. One row per date stays small."""
    stats = {
        date: values
        for date, *values in feed.groupBy("batch_date")
        .agg(count("*"), *aggregations)
        .collect()
    }
    if None in stats:
        raise ValueError(f"{stats[None][0]} rows have no batch_date")
    return {date.isoformat(): stats[date] for date in sorted(stats)}


def list_batch_dates(feed: DataFrame) -> list[str]:
    """Return the feed's batch dates as sorted ISO strings."""
    return list(_summarize_batches(feed))


def pending_batches(
    stored: Snapshot, job: str, feed: DataFrame
) -> dict[str, BatchFingerprint]:
    """Return the batches that ``job`` hasn't applied, keyed by date. Raises if an applied batch has changed."""
    fingerprint = F.sum(record_hash(sorted(feed.columns)).cast("decimal(20)")).cast(
        "string"
    )
    incoming = {
        date: BatchFingerprint(*summary)
        for date, summary in _summarize_batches(feed, fingerprint).items()
    }
    applied = stored.progress(job, {})
    if changed := [
        date
        for date, batch in incoming.items()
        if date in applied and applied[date] != list(batch)
    ]:
        raise BatchChangedError(
            f"{job} has applied {', '.join(changed)} with other rows; deliver these as a new batch"
        )
    return {date: batch for date, batch in incoming.items() if date not in applied}


def in_batches(dates: Collection[str]) -> Column:
    """Build a filter on the given batch dates that supports predicate pushdown."""
    date_literals = ", ".join(f"DATE '{date}'" for date in dates)
    return expr(f"batch_date IN ({date_literals})" if dates else "false")


def note_applied(
    tx: Transaction, job: str, batches: Mapping[str, BatchFingerprint]
) -> None:
    """Mark the batches as applied within the transaction that applies them."""
    applied = tx.progress(job, {})
    if applied.keys() & batches.keys():
        raise ConcurrentWriteError(
            f"another run of {job} has applied some of these batches meanwhile"
        )
    tx.note_progress(job, {**applied, **batches})


def apply_batches(
    store: TableStore,
    job: str,
    feed: DataFrame,
    merge: Callable[[Transaction, DataFrame], None],
    increments: int = 1,
) -> None:
    """Merge pending batches into the store in date order, using up to ``increments`` transactions.

    Progress is committed atomically with the data, so a restart or replay skips exactly the applied batches.
    More increments reduce the work lost on failure.
    """
    pending = list(pending_batches(store.snapshot(), job, feed).items())
    batches_per_tx = max(1, math.ceil(len(pending) / increments))
    for start in range(0, len(pending), batches_per_tx):
        batches = dict(pending[start : start + batches_per_tx])
        with store.transaction() as tx:
            merge(tx, feed.filter(in_batches(batches)))
            note_applied(tx, job, batches)


def merge_versions(
    df: DataFrame,
    key: str,
    version: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Deduplicate to one row per key, taking values from the row with the highest ``version`` (nulls sort lowest).

    Columns in ``aggregations`` are instead aggregated over all of the key's rows. Merging stored rows with new
    ones gives the same result as a full recompute, and each task partially aggregates before the shuffle.
    """
    value_columns = [
        name for name in df.columns if name != key and name not in aggregations
    ]
    latest = expr(
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(version)}))"
    ).alias("_winner")
    agg_exprs = (agg_func(name).alias(name) for name, agg_func in aggregations.items())
    return (
        df.groupBy(xxhash64(key), key)
        .agg(latest, *agg_exprs)
        .select(key, "_winner.*", *aggregations)
    )
