"""Multi-pass processing of a corpus, for algorithms that shuffle one record per few bytes of text.

One Spark row per record would take many times the size of the corpus. Instead, documents are shuffled once into
shards that fit in a task's memory, every pass reuses that shuffle, and the records one group sends to another are
batched into a single compressed row, a *message*. All steps are deterministic, so Spark can recompute any of them.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tidystar.functions.text import quoted
from tidystar.llm.arrays import run_start_mask, find_in_sorted, runs
from tidystar.llm.workers import prepare_executors
from tidystar.plans.sizing import get_shuffle_partitions

SHARD_BYTES = 2 << 20
FAN_OUT = 1024
MESSAGE_SCHEMA = "address int, sender bigint, records binary"

_MIN_SHARD_BYTES = 128 << 10
_MAX_GROUPS_PER_TASK = 32

ShardPass = Callable[[int, pa.Table, np.ndarray], pa.Table]


def _repartition_round_robin(
    df: DataFrame, group_column: str, num_groups: int
) -> DataFrame:
    """Assign numbered groups to partitions round-robin. Hash partitioning so few large groups would cause skew."""
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), num_groups // _MAX_GROUPS_PER_TASK
    )
    return df.repartitionById(min(num_partitions, num_groups), group_column)


class Route:
    """Routes records of one type to ``receivers`` numbered groups. A record's ``to`` field is its destination.

    Each group writes at most ``fan_out`` messages. With more receivers than that, records are routed through
    multiple shuffles, so that messages don't shrink as the corpus grows.
    """

    def __init__(self, fields: list[tuple], receivers: int, fan_out: int = FAN_OUT):
        self.dtype = np.dtype([("to", "u4"), *fields])
        self.receivers = receivers
        self._hops = max(1, math.ceil(math.log(receivers, fan_out)))
        self._base = math.ceil(receivers ** (1 / self._hops))

    def records(self, count: int, /, **fields: np.ndarray | int) -> np.ndarray:
        """Create ``count`` records with the given field values. All other fields are zero."""
        records = np.zeros(count, self.dtype)
        for name, values in fields.items():
            records[name] = values
        return records

    def pack(self, sender: int, records: np.ndarray, hop: int = 1) -> pa.Table:
        """Serialize records into ``MESSAGE_SCHEMA`` rows, with one compressed columnar payload per address."""
        addresses = records["to"] // self._base ** (self._hops - hop)
        order = np.argsort(addresses, kind="stable")
        columns = [records[name].take(order, axis=0) for name in self.dtype.names]
        starts, counts = runs(run_start_mask(addresses[order]))
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(b"".join(column[start:end].tobytes() for column in columns))
            for start, end in zip(starts.tolist(), (starts + counts).tolist())
        ]
        headers = {
            "address": addresses[order[starts]].astype(np.int32),
            "sender": np.full(len(starts), sender),
        }
        return pa.table({**headers, "records": pa.array(payloads, pa.binary())})

    def unpack(self, messages: pa.Table) -> np.ndarray:
        """Deserialize ``MESSAGE_SCHEMA`` rows into records."""
        payloads = messages["records"].to_pylist()
        decompress = zstandard.ZstdDecompressor().decompress
        counts = [
            zstandard.frame_content_size(payload) // self.dtype.itemsize
            for payload in payloads
        ]
        records = np.empty(sum(counts), self.dtype)
        start = 0
        for payload, count in zip(map(decompress, payloads), counts):
            for name, (dtype, offset) in self.dtype.fields.items():
                records[name][start : start + count] = np.frombuffer(
                    payload, dtype, count, offset * count
                )
            start += count
        return records

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Shuffle messages through any remaining hops and group them by receiver."""
        for hop in range(2, self._hops + 1):
            grouped = messages.withColumn(
                "sender", expr(f"sender div {self._base}")
            ).groupBy("address", "sender")
            messages = grouped.applyInArrow(self._relay(hop), MESSAGE_SCHEMA)
        return _repartition_round_robin(messages, "address", self.receivers).groupBy(
            "address"
        )

    def _relay(self, hop: int) -> Callable:
        return lambda key, messages: self.pack(
            key[1].as_py(), self.unpack(messages), hop
        )

    def answer(
        self,
        messages: DataFrame,
        func: Callable[[np.ndarray], np.ndarray],
        reply_route: "Route",
    ) -> DataFrame:
        """Apply ``func`` to each receiver's records and serialize the results as messages for ``reply_route``."""
        return self.deliver(messages).applyInArrow(
            lambda key, received: reply_route.pack(
                key[0].as_py(), func(self.unpack(received))
            ),
            MESSAGE_SCHEMA,
        )


class Shards:
    """Documents partitioned into ``count`` shards, each with about ``size`` bytes of text or one longer document.

    Functions receive a shard as a table of ``id``, ``text`` (binary, with nulls as empty) and ``row`` (the other
    columns). Row order is the same in every pass, so offsets into a shard's texts stay valid between passes.
    """

    def __init__(
        self, docs: DataFrame, id_column: str, text_column: str, size: int = SHARD_BYTES
    ):
        spark = docs.sparkSession
        prepare_executors(spark)
        text = coalesce(col(text_column), lit("")).cast("binary")
        total_bytes = docs.select(F.sum(octet_length(text))).first()[0] or 0
        shards_for_parallelism = min(
            2 * spark.sparkContext.defaultParallelism, total_bytes // _MIN_SHARD_BYTES
        )
        self.count = max(1, math.ceil(total_bytes / size), shards_for_parallelism)
        self._columns = docs.columns
        self._text_column = text_column

        row_struct = struct(
            *(col(quoted(name)) for name in docs.columns if name != text_column)
        )
        df = docs.select(
            col(id_column).cast("bigint").alias("id"),
            text.alias("text"),
            row_struct.alias("row"),
        )
        df = df.withColumn(
            "shard", pmod(xxhash64("id", "text"), lit(self.count)).cast("int")
        )
        self._rows = _repartition_round_robin(df, "shard", self.count)

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Call ``func`` with each shard's id and documents."""
        grouped = self._rows.groupBy("shard")
        return grouped.applyInArrow(
            lambda key, docs: func(key[0].as_py(), _sort_documents(docs)), schema
        )

    def map_with(
        self,
        route: Route,
        messages: DataFrame,
        func: ShardPass,
        schema: str | StructType,
    ) -> DataFrame:
        """Call ``func`` with each shard's id, its documents and the records routed to it."""
        aliased_df = self._rows.select(
            *(col(name).alias(name) for name in self._rows.columns)
        )
        cogrouped = aliased_df.groupBy("shard").cogroup(route.deliver(messages))
        return cogrouped.applyInArrow(
            lambda key, docs, received: func(
                key[0].as_py(), _sort_documents(docs), route.unpack(received)
            ),
            schema,
        )

    def rewrite(
        self,
        route: Route,
        messages: DataFrame,
        func: Callable[[pa.Table, np.ndarray], dict],
        added_schema: str,
    ) -> DataFrame:
        """Replace the text and add the ``added_schema`` (DDL) columns, using the output of ``func`` for each shard."""
        added_schema = StructType.fromDDL(added_schema)
        schema = StructType(
            [self._rows.schema["row"], StructField("text", StringType()), *added_schema]
        )

        def rewrite_shard(_: int, docs: pa.Table, records: np.ndarray) -> pa.Table:
            return pa.table({"row": docs["row"], **func(docs, records)}).cast(
                to_arrow_schema(schema)
            )

        names = (
            name for name in self._columns if name.lower() not in added_schema.names
        )
        columns = (
            col("text" if name == self._text_column else f"row.{quoted(name)}").alias(
                name
            )
            for name in names
        )
        return self.map_with(route, messages, rewrite_shard, schema).select(
            *columns, *added_schema.names
        )


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("id", "ascending"), ("text", "ascending")])


@dataclass(frozen=True)
class Census:
    """Counts 64-bit keys across the corpus and sends each shard the counts for its keys.

    Counts are pre-aggregated per shard, so a hot key can't overload a task. Keys are truncated to a receiver id
    plus 32 bits. The few that collide are counted together, so a count may be too high but never too low.
    """

    reports: Route
    replies: Route

    MOST = 2**16 - 1

    @classmethod
    def of(cls, shards: Shards, shards_per_receiver: int) -> "Census":
        """Create a key counter in which each receiver gets about as many keys as ``shards_per_receiver`` shards."""
        fields = [("origin", "u4"), ("key", "u4"), ("count", "u2")]
        return cls(
            Route(fields, math.ceil(shards.count / shards_per_receiver)),
            Route(fields, shards.count),
        )

    def _shortened(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) % self.reports.receivers << 32 | keys & 0xFFFFFFFF

    def take(
        self, shards: Shards, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Count keys across all shards and return ``replies`` messages for those that occur more than once."""

        def count_shard_keys(shard_id: int, docs: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                self._shortened(extract_keys(docs)), return_counts=True
            )
            counts = np.minimum(counts, self.MOST)
            records = self.reports.records(
                len(keys), to=keys >> 32, origin=shard_id, key=keys, count=counts
            )
            return self.reports.pack(shard_id, records)

        def merge_counts(records: np.ndarray) -> np.ndarray:
            _, key_indices = np.unique(records["key"], return_inverse=True)
            records["count"] = np.minimum(
                np.bincount(key_indices, records["count"]), self.MOST
            )[key_indices]
            duplicates = records.compress(records["count"] > 1)
            duplicates["to"], duplicates["origin"] = (
                duplicates["origin"].copy(),
                duplicates["to"].copy(),
            )
            return duplicates

        return self.reports.answer(
            shards.map(count_shard_keys, MESSAGE_SCHEMA), merge_counts, self.replies
        )

    def counts(self, keys: np.ndarray, replies: np.ndarray) -> np.ndarray:
        """Look up the global count of each of a shard's keys in that shard's replies, capped at ``MOST``."""
        duplicate_keys = replies["origin"].astype(np.uint64) << 32 | replies["key"]
        order = np.argsort(duplicate_keys)
        found, positions = find_in_sorted(duplicate_keys[order], self._shortened(keys))
        counts = np.ones(len(keys), np.int64)
        counts[found] = replies["count"][order[positions]]
        return counts
