"""Top-N rows per key.

Each function filters ``row_number()`` against a constant. Spark optimizes this exact pattern with a partial
``WindowGroupLimit`` before the shuffle: each map task emits only its local top rows per key, so even a heavily
skewed key sends just a few rows per task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number, xxhash64

Keys = Sequence[str | Column]


def top_per_key(
    df: DataFrame, keys: Keys, order_by: Keys, limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order, ranked from 1.

    The key's hash is the first sort column because Spark sorts on an eight-byte prefix, which string ids often share.
    """
    rank = row_number().over(
        Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= limit)


def first_per_key(df: DataFrame, keys: Keys, order_by: Keys) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Keys, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_columns`` descending with nulls last."""
    return first_per_key(df, keys, [desc_nulls_last(name) for name in version_columns])
