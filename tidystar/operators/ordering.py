"""Order-dependent operations that avoid sending a whole table, or a whole key, through one task.

Rows are range-partitioned on the full sort order, so a hot key spans multiple partitions. Each partition is
processed independently, and only per-partition totals are shared between them.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    monotonically_increasing_id,
)

from tidystar.plans.workspace import materialize

BLOCK_ROWS = 1024

# monotonically_increasing_id() stores the partition id in its upper bits and the row index in the lower 33.
_SLICE = "int(shiftright(_place, 33))"
_ROW_IN_SLICE = f"(_place & {2**33 - 1})"


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and sort the rows, then materialize them because range boundaries vary between executions."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumn("_place", monotonically_increasing_id()))


def _partition_offsets_sql(sorted_df: DataFrame, exprs: Sequence[str]) -> list[str]:
    """Return SQL for each integer expression's sum over all preceding partitions. Collects one row per partition."""
    if len(sorted_df.inputFiles()) <= 1:
        return ["0L"] * len(exprs)
    sums = sorted_df.groupBy(F.expr(_SLICE)).agg(
        *(F.expr(f"coalesce(sum({expr}), 0)") for expr in exprs)
    )
    by_partition = {row[0]: row[1:] for row in sums.collect()}
    ordered_sums = [
        by_partition.get(index, [0] * len(exprs))
        for index in range(max(by_partition, default=0) + 1)
    ]
    offsets = (accumulate(column, initial=0) for column in zip(*ordered_sums))
    return [
        f"array({', '.join(f'{offset}L' for offset in column)})[{_SLICE}]"
        for column in offsets
    ]


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], id_column: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers starting at ``after + 1``, like an identity column.

    ``order_by`` must uniquely identify each row, so that the numbers don't depend on partitioning. The input is
    evaluated eagerly, and the result can be reused safely.
    """
    sorted_df = _materialize_sorted_partitions(df, order_by)
    [row_offset] = _partition_offsets_sql(sorted_df, ["1"])
    return sorted_df.withColumn(
        id_column, F.expr(f"{after + 1}L + {row_offset} + {_ROW_IN_SLICE}")
    ).drop("_place")


def fill_missing_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str], after: int
) -> DataFrame:
    """Fill null ids using :func:`number_rows`, leaving existing ids unchanged."""
    numbered = number_rows(
        df, [asc_nulls_first(id_column), *order_by], "_new_id", after
    )
    return numbered.withColumn(id_column, coalesce(id_column, "_new_id")).drop(
        "_new_id"
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Add running totals that include the current row. ``exprs`` maps output names to integer SQL expressions."""
    sorted_df = _materialize_sorted_partitions(df, order_by)
    window_sql = "PARTITION BY _slice ORDER BY _place ROWS UNBOUNDED PRECEDING"
    offsets = _partition_offsets_sql(sorted_df, list(exprs.values()))
    totals = (
        f"{offset} + sum({exprs[name]}) OVER ({window_sql}) AS {name}"
        for name, offset in zip(exprs, offsets)
    )
    labelled = sorted_df.withColumn("_slice", F.expr(_SLICE))
    num_partitions = len(sorted_df.inputFiles())
    repartitioned = (
        labelled.repartitionById(num_partitions, "_slice")
        if num_partitions > 1
        else labelled
    )
    return repartitioned.selectExpr("*", *totals).drop("_slice", "_place")


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_offset: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    position_column: str | None = None,
) -> DataFrame:
    """Add window columns that use at most ``max_offset`` preceding or following rows within a key.

    ``columns`` builds them from a window spec, and the result matches ``partitionBy(keys).orderBy(order_by)``.
    To bound window partition size, the sorted table is split into blocks of ``BLOCK_ROWS`` rows, each padded with
    ``max_offset`` overlapping rows on either side. ``position_column``, if set, holds the global sort position.
    """
    size = max(BLOCK_ROWS, max_offset)
    numbered = number_rows(df, [*keys, *order_by], "_position")
    blocks = f"explode(sequence((_position - {max_offset}) div {size}, (_position + {max_offset}) div {size})) AS _block"
    window = Window.partitionBy("_block", *keys).orderBy("_position")
    result = numbered.selectExpr("*", blocks).withColumns(dict(columns(window)))
    result = result.filter(f"_block = _position div {size}").drop("_block")
    return (
        result.withColumnRenamed("_position", position_column)
        if position_column
        else result.drop("_position")
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value: str, row_id: str, median_column: str
) -> DataFrame:
    """Return the median of each key's non-null values, averaging the middle two when the count is even.

    Spark's built-in ``median`` gathers a key's values in one task. This instead sorts all values by key, computes
    each key's middle positions, and looks up the values at those positions.
    """
    values = df.filter(col(value).isNotNull()).select(*keys, value, row_id)
    numbered = number_rows(values, values.columns, "_position")
    median_positions = (
        numbered.groupBy(*keys)
        .agg(F.expr("min(_position) + max(_position)").alias("_ends"))
        .selectExpr("explode(array(_ends div 2, (_ends + 1) div 2)) AS _position")
    )
    return (
        numbered.join(median_positions, "_position")
        .groupBy(*keys)
        .agg(avg(value).alias(median_column))
    )
