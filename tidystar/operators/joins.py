"""Joins that handle data skew by broadcasting or salting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidystar.functions.text import sql_literals, quoted
from tidystar.plans.sizing import (
    fits_broadcast,
    fits_broadcast_in_memory,
    get_shuffle_partitions,
)

# Rows are counted per hash bucket of the join key, which bounds the data collected to the driver.
NUM_HASH_BUCKETS = 1 << 16

# Each salt targets a quarter of a partition's rows. Buckets at least twice that size get one salt per multiple.
SALTS_PER_PARTITION = 4
MAX_SALTS = 4096
MIN_ROWS_PER_SALT = 32


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str | Sequence[str] | None,
    how: str = "left",
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a ``dimension`` with few rows per key.

    The dimension is broadcast if it is within the broadcast threshold both on disk and in memory. Otherwise hot
    keys are salted in proportion to their row counts, and only their dimension rows are replicated.

    ``spread_by`` names columns that vary within a key, such as a row id. The salt is their hash, so task retries
    are deterministic. Pass ``None`` if the keys in ``df`` are unique to skip the skew detection pass.
    If ``df`` is expensive to compute, pass the source scan of its keys as ``skewed_like`` to detect skew from that.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. With ``null_safe``, null keys match each other.
    """
    keys = _names(on)
    aliases = [f"_key_{index}" for index in range(len(keys))]
    dimension = dimension.withColumnsRenamed(dict(zip(keys, aliases)))
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quoted(key)} {equality_op} {alias}" for key, alias in zip(keys, aliases)
    )
    estimate_fits = fits_broadcast(dimension)
    can_broadcast = estimate_fits and fits_broadcast_in_memory(dimension)
    if not can_broadcast and spread_by is not None:
        key_map = dict(zip(keys, aliases))
        output_columns = ("_dealt", "_copied")
        df, dimension = _salt_join_keys(
            df, dimension, key_map, _names(spread_by), output_columns, skewed_like
        )
        condition = f"_dealt = _copied AND {condition}"
    if estimate_fits:
        # Without a hint, Spark would broadcast the dimension based on the size estimate alone.
        dimension = dimension.hint("broadcast" if can_broadcast else "merge")
    return df.join(dimension, expr(condition), how).drop(*aliases, "_dealt", "_copied")


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed. A key that is hot on both sides is salted on both."""
    left, right = _salt_join_keys(
        left, right, {key: key}, [left_id], ("_across", "_across")
    )
    right, left = _salt_join_keys(
        right, left, {key: key}, [right_id], ("_down", "_down")
    )
    return left.join(right, ["_across", "_down", key]).drop("_across", "_down")


def _salt_join_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key_map: Mapping[str, str],
    spread_by: Sequence[str],
    output_columns: tuple[str, str],
    skewed_like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a join key hash to each side as ``output_columns``, salted if the key is hot in ``skewed_df``.

    ``key_map`` maps the key columns of ``skewed_df`` to those of ``other_df``, whose rows are replicated once per
    salt. Using the hash as the first join key also makes the join's sorts cheap.
    """
    types = dict(skewed_df.dtypes)
    skewed_hash = f"xxhash64({', '.join(map(quoted, key_map))})"
    other_hash = f"xxhash64({', '.join(f'try_cast({other} AS {types[key]})' for key, other in key_map.items())})"
    salt_counts = _compute_salt_counts(
        skewed_df if skewed_like is None else skewed_like, skewed_hash
    )
    if not salt_counts:
        return skewed_df.withColumn(
            output_columns[0], expr(skewed_hash)
        ), other_df.withColumn(output_columns[1], expr(other_hash))

    def salt_count_sql(key_hash: str) -> str:
        bucket = f"int({key_hash} & {NUM_HASH_BUCKETS - 1})"
        hot_buckets = sql_literals(salt_counts)
        return f"if({bucket} IN ({hot_buckets}), map_from_arrays(array({hot_buckets}), array({sql_literals(salt_counts.values())}))[{bucket}], 1)"

    row_salt = f"pmod(xxhash64({', '.join(map(quoted, spread_by))}), {salt_count_sql(skewed_hash)})"
    all_salts = f"explode(sequence(0, {salt_count_sql(other_hash)} - 1)) AS _salt"
    return (
        skewed_df.selectExpr("*", f"{skewed_hash} ^ {row_salt} AS {output_columns[0]}"),
        other_df.selectExpr("*", all_salts)
        .selectExpr("*", f"{other_hash} ^ _salt AS {output_columns[1]}")
        .drop("_salt"),
    )


def _compute_salt_counts(df: DataFrame, key_hash: str) -> dict[int, int]:
    """Return the number of salts per skewed hash bucket, based on exact row counts. Empty if there is no skew."""
    histogram = (
        df.groupBy(expr(f"{key_hash} & {NUM_HASH_BUCKETS - 1}")).count().toArrow()
    )
    buckets, row_counts = (column.to_numpy() for column in histogram.columns)
    target_salts = min(
        SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_SALTS
    )
    salt_counts = row_counts // max(row_counts.sum() // target_salts, MIN_ROWS_PER_SALT)
    return dict(
        sorted(
            zip(
                buckets[salt_counts > 1].tolist(), salt_counts[salt_counts > 1].tolist()
            )
        )
    )


def _names(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
