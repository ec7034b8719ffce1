"""Test that approximate queries match exact results within their stated error bounds."""

import numpy as np
import pytest

from tests.support import FEEDS, create_duckdb_connection, rows
from tidystar.catalog import QUERIES
from tidystar.jobs.crime.reports import find_frequent_addresses
from tidystar.jobs.quality import profiles
from tidystar.jobs.quality.sql import DISTINCT_RECORD_COUNTS
from tidystar.jobs.social.reports import QUANTILE_COLUMNS, compute_response_quantiles
from tidystar.jobs.social.sql import SOCIAL_CLEAN
from tidystar.models.spec import INGESTION_FIELDS, Field, Table

pytestmark = pytest.mark.usefixtures("checked_writes")

NUMBERS = Table("numbers", (*INGESTION_FIELDS, Field("n", "bigint"), Field("blank")))


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def db(large_dir):
    return create_duckdb_connection(large_dir)


def test_cumulative_distinct_counts_are_within_one_percent(spark, large_dir, db):
    expected = db.sql(
        f"""SELECT table_name, batch_date, sum(record_count) OVER so_far, sum(new_records) OVER so_far
        FROM ({DISTINCT_RECORD_COUNTS}) WINDOW so_far AS (PARTITION BY table_name ORDER BY batch_date) ORDER BY ALL"""
    ).fetchall()
    actual = rows(QUERIES["approx_distinct_records"](spark, large_dir))
    assert actual == [
        (*key, pytest.approx(distinct_count, rel=0.01, abs=2))
        for *key, distinct_count in expected
    ]
    assert all(
        distinct_count <= record_count for *_, record_count, distinct_count in actual
    )


def test_cumulative_totals_require_only_sketches_of_earlier_batches(spark, store):
    def create_batch(month: int, start_id: int):
        columns = (
            "id AS row_id",
            f"make_date(2024, {month}, 1) AS batch_date",
            "id AS n",
            "string(NULL) AS blank",
        )
        return {NUMBERS: spark.range(start_id, start_id + 400_000).selectExpr(*columns)}

    for feeds in (
        create_batch(1, 0),
        create_batch(2, 200_000),
        create_batch(2, 200_000),
    ):
        profiles.sketch_new_batches(store, feeds)
    totals = rows(
        profiles.records_to_date(store.snapshot()),
        "records_to_date",
        "distinct_to_date",
    )
    assert totals == [
        (400_000, pytest.approx(400_000, rel=0.01)),
        (800_000, pytest.approx(600_000, rel=0.01)),
    ]


def test_column_cardinalities_are_within_five_percent(spark, large_dir, db):
    actual = rows(QUERIES["approx_column_cardinality"](spark, large_dir))
    assert len(actual) == sum(len(feed.data_columns) for feed in FEEDS)
    for table, column, non_null_count, estimate in actual:
        [(expected_non_null_count, distinct_count)] = db.sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        ).fetchall()
        assert (
            estimate <= non_null_count == expected_non_null_count
            and estimate == pytest.approx(distinct_count, rel=0.05, abs=2)
        )


def test_cardinality_counts_empty_strings_and_ignores_nulls(spark):
    df = spark.range(3).selectExpr("bigint(NULL) AS n", "'' AS blank")
    assert rows(profiles.estimate_column_cardinalities(df, NUMBERS)) == [
        ("numbers", "blank", 3, 1),
        ("numbers", "n", 0, 0),
    ]


def test_quantiles_are_observed_values_within_rank_error(spark, large_dir, db):
    db.sql(f"CREATE TABLE clean AS {SOCIAL_CLEAN}")
    sorted_values = {
        (group, column): group_values
        for column in QUANTILE_COLUMNS
        for group, group_values in db.sql(
            f"SELECT age_group, list({column} ORDER BY {column}) FROM clean WHERE isfinite({column}) GROUP BY ALL"
        ).fetchall()
    }
    actual = rows(QUERIES["approx_survey_quantiles"](spark, large_dir))
    assert len(actual) == 5 * len(sorted_values)
    for group, column, percentile, count, estimate in actual:
        assert count == len(sorted_values[group, column])
        ranks = np.flatnonzero(np.array(sorted_values[group, column]) == estimate) + 1
        assert np.abs(ranks - count * percentile / 100).min() <= 0.005 * count + 1


def test_quantiles_exclude_null_and_non_finite_values(spark):
    edge_case_expr = "array(1D, double('inf'), double('nan'), NULL)[int(id)]"
    answers = spark.range(4).selectExpr(
        "-5L AS age", *(f"{edge_case_expr} AS {column}" for column in QUANTILE_COLUMNS)
    )
    assert set(
        rows(
            compute_response_quantiles(answers), "age_group", "value_count", "estimate"
        )
    ) == {(None, 1, 1.0)}


def assert_frequency_estimates(estimates, exact_counts: dict):
    total = sum(exact_counts.values())
    assert {address for address, n in exact_counts.items() if n >= 0.001 * total} <= {
        row[0] for row in estimates
    }
    for address, estimate, total_rows in estimates:
        assert total_rows == total and exact_counts[address] >= 0.0005 * total
        assert estimate == pytest.approx(exact_counts[address], abs=0.0005 * total)


def test_frequent_address_estimates_are_within_error_bounds(spark, large_dir, db):
    exact_counts = db.sql(
        "SELECT address, count(*) FROM crime_incidents WHERE address IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert_frequency_estimates(
        rows(QUERIES["approx_frequent_addresses"](spark, large_dir)), dict(exact_counts)
    )


@pytest.mark.parametrize("partitions", [1, 16])
def test_finds_frequent_addresses_followed_by_long_tail(spark, partitions):
    reports = spark.range(0, 200_000, numPartitions=partitions)
    reports = reports.selectExpr("string(if(id < 20000, -1 - id % 100, id)) AS address")
    assert_frequency_estimates(
        rows(find_frequent_addresses(reports)),
        dict(rows(reports.groupBy("address").count())),
    )
