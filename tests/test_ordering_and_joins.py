import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead, spark_partition_id

from tests.support import LARGE_SCALE_CONF, get_physical_plan, rows, settings
from tidystar.operators import ordering
from tidystar.operators.columns import (
    MissingColumnsError,
    deduplicate_column_names,
    drop_columns,
)
from tidystar.operators.dimensions import derive_dimension
from tidystar.operators.joins import join_many_to_many, join_dimension
from tidystar.operators.ranking import latest_per_key, top_per_key


@pytest.fixture(autouse=True)
def at_scale(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a ninth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 9 != 1 THEN id % 500 END AS key"
    return spark.range(9000).selectExpr(
        "id", key_expr, "pmod(xxhash64(id), 1000) AS amount"
    )


def max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_and_ordered_for_any_partitioning(
    spark, partitions
):
    shuffled_df = (
        spark.range(5000)
        .selectExpr("id * id * 1000 AS position")
        .repartition(partitions)
    )
    numbered_df = ordering.number_rows(shuffled_df, ["position"], "n", after=2**40)
    assert rows(numbered_df) == [(i * i * 1000, 2**40 + i + 1) for i in range(5000)]
    assert "Window" not in get_physical_plan(numbered_df)


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    nondeterministic_df = spark.range(2000).selectExpr(
        "reflect('java.util.UUID', 'randomUUID') AS key"
    )
    numbered_df = ordering.number_rows(nondeterministic_df, ["key"], "n")
    original_rows = rows(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(
        numbered_df.select("*")
    ) == original_rows and "Exchange" not in get_physical_plan(numbered_df)


def test_number_rows_handles_empty_input(spark):
    assert (
        rows(ordering.number_rows(spark.range(5).filter("id > 9"), ["id"], "n")) == []
    )


def test_only_missing_ids_are_filled(spark):
    partial_ids_df = spark.range(6).selectExpr(
        "id AS arrival", "if(id % 2 = 0, id + 1, NULL) AS key"
    )
    filled_df = ordering.fill_missing_ids(partial_ids_df, "key", ["arrival"], after=10)
    assert rows(filled_df) == [(0, 1), (1, 11), (2, 3), (3, 12), (4, 5), (5, 13)]


def test_running_totals_match_global_window(skewed):
    totals_df = ordering.with_running_totals(skewed, ["key", "id"], {"total": "amount"})
    assert rows(totals_df) == rows(
        skewed.withColumn("total", F.sum("amount").over(Window.orderBy("key", "id")))
    )


@pytest.mark.parametrize("block_rows", [2, 7, 1000])
def test_bounded_lag_and_lead_match_standard_window(skewed, monkeypatch, block_rows):
    def build_lag_lead_columns(window):
        return {
            "back": lag("amount", 3).over(window),
            "ahead": lead("amount", 2).over(window),
        }

    monkeypatch.setattr(ordering, "BLOCK_ROWS", block_rows)
    expected = skewed.withColumns(
        build_lag_lead_columns(Window.partitionBy("key").orderBy("id"))
    )
    assert rows(
        ordering.with_bounded_window_columns(
            skewed, ["key"], ["id"], 3, build_lag_lead_columns
        )
    ) == rows(expected)


def test_medians_are_exact(skewed):
    amounts_by_key = {}
    for row in skewed.collect():
        amounts_by_key.setdefault(row.key, []).append(row.amount)
    medians_df = ordering.compute_exact_medians(
        skewed, ["key"], "amount", "id", "median"
    )
    assert dict(rows(medians_df)) == {
        key: statistics.median(amounts) for key, amounts in amounts_by_key.items()
    }


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_standard_join(spark, skewed, how, null_safe):
    dim_df = spark.range(400).selectExpr("int(nullif(id, 0)) AS key", "id * 2 AS label")
    renamed_df = dim_df.withColumnRenamed("key", "other")
    expected = skewed.join(
        renamed_df, expr("key <=> other" if null_safe else "key = other"), how
    ).drop("other")
    assert rows(
        join_dimension(
            skewed, dim_df, "key", how=how, null_safe=null_safe, spread_by="id"
        )
    ) == rows(expected)


def test_large_dimension_is_not_broadcast_and_hot_key_is_salted(spark, skewed):
    dim_df = spark.range(500).selectExpr("id AS key", "id * 2 AS label")
    joined_df = join_dimension(skewed, dim_df, "key", spread_by="id")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        max_partition_fraction(joined_df)
        < 0.22
        < 1 / 3
        < max_partition_fraction(skewed.join(dim_df, "key", "left"))
    )


def test_uniform_keys_do_not_replicate_dimension_rows(spark):
    fact_df = spark.range(200_000).selectExpr("id", "id % 50000 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        assert "Generate" not in get_physical_plan(
            join_dimension(
                fact_df, spark.range(50_000).toDF("key"), "key", spread_by="id"
            )
        )


def test_many_to_many_join_handles_skew_on_both_sides(spark):
    left_df, right_df = (
        spark.range(900).selectExpr(f"id AS {name}", "if(id % 3 = 0, 0, id) AS key")
        for name in "ab"
    )
    joined_df = join_many_to_many(left_df, right_df, "key", "a", "b")
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert max_partition_fraction(joined_df) < 0.22


def test_small_dimension_is_broadcast(spark, skewed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            join_dimension(skewed, spark.range(9).toDF("key"), "key", spread_by="id")
        )


def test_ranking_applies_partial_group_limit_before_shuffle(skewed):
    for df in (
        latest_per_key(skewed, ["key"], ["id"]),
        top_per_key(skewed, ["key"], ["amount", "id"], 10, "rank"),
    ):
        pre_shuffle_plan = get_physical_plan(df).split("Exchange")[-1]
        assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_surrogate_keys_follow_first_occurrence_including_null(spark):
    records = [(10, "b"), (20, None), (30, "a"), (40, "b")]
    random.Random(1).shuffle(records)
    source_df = spark.createDataFrame(records, "position long, `Age Group` string")
    assert rows(derive_dimension(source_df, ["Age Group"], ["position"], "id")) == [
        (1, "b"),
        (2, None),
        (3, "a"),
    ]


@pytest.mark.parametrize("name", ["absent", "ID"])
def test_drop_columns_requires_exact_name(spark, name):
    with pytest.raises(MissingColumnsError, match=name):
        drop_columns(spark.range(1), [name])


def test_duplicate_and_empty_column_names_are_made_unique():
    assert deduplicate_column_names(["a", "A", "a_1", "", ""]) == [
        "a",
        "A_1",
        "a_1_1",
        "unnamed",
        "unnamed_1",
    ]
