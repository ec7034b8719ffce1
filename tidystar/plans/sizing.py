"""Size estimates for choosing join and partitioning strategies."""

import math

from pyspark.sql import DataFrame, SparkSession

_MIN_TASK_BYTES = 128 * 1024

# Per-row hash table overhead, and the approximate ratio of in-memory to on-disk size for a distinct row.
_HASH_ENTRY_BYTES = 32
_MEMORY_EXPANSION_FACTOR = 10


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def _size(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for scans and tends to overestimate joins."""
    return _size(df._jdf.queryExecution().optimizedPlan())


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the inputs that ``df`` is computed from."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_size(leaf_nodes.apply(index)) for index in range(leaf_nodes.size()))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return max(0, _get_sql_conf(spark).autoBroadcastJoinThreshold())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def max_broadcast_rows(spark: SparkSession, row_bytes: int) -> int:
    """Return how many rows of the given size fit in a hash table within the broadcast threshold."""
    return _get_broadcast_threshold(spark) // (row_bytes + _HASH_ENTRY_BYTES)


def fits_broadcast_in_memory(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast threshold as a hash table. Runs a count unless its inputs are tiny.

    The optimizer's estimate is unreliable here: it is based on compressed file sizes, so a few MB can be millions of rows.
    """
    spark = df.sparkSession
    if get_input_bytes(df) * _MEMORY_EXPANSION_FACTOR <= _get_broadcast_threshold(
        spark
    ):
        return True
    return df.count() <= max_broadcast_rows(spark, df._jdf.schema().defaultSize())


def get_split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size (``spark.sql.files.maxPartitionBytes``)."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def repartition_small_scan(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a small scan to increase parallelism before expensive per-row work.

    A scan with at least one split per core is returned unchanged, so large inputs are never shuffled.
    ``partition_columns`` should have high cardinality so that rows are distributed evenly.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    input_bytes = get_input_bytes(df)
    num_partitions = min(num_cores, math.ceil(input_bytes / _MIN_TASK_BYTES))
    return (
        df.repartition(num_partitions, *partition_columns)
        if num_partitions > 1 and input_bytes < num_cores * get_split_bytes(spark)
        else df
    )
