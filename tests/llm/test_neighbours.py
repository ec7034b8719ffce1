"""Tests comparing the nearest-neighbour block join with a double-precision brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import rows
from tidystar.llm import queries
from tidystar.llm.neighbours import find_nearest_neighbours


def assert_matches_brute_force(
    actual: list[tuple], vectors: dict[int, list[float]], every: int, k: int = 5
) -> None:
    dot = lambda a, b: math.fsum(x * y for x, y in zip(a, b))
    expected = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % every == 0):
        query = vectors[query_id]
        scores = {
            vec_id: dot(query, vector)
            / math.sqrt(dot(query, query) * dot(vector, vector))
            for vec_id, vector in vectors.items()
        }
        top_k_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        expected += [
            (query_id, rank, vec_id, pytest.approx(scores[vec_id], abs=1e-14))
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    assert actual == expected


def table(spark, records):
    return spark.createDataFrame(list(records), "vec_id long, embedding array<double>")


@pytest.mark.parametrize(
    "dimensions, block_values", [(16, 1 << 21), (16, 400), (1100, 1 << 21)]
)
def test_ranking_is_exact_for_duplicates_and_differences_below_int8_precision(
    spark, dimensions, block_values
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, dimensions))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + rng.normal(size=(100, dimensions)) * 1e-3
    vectors[2::30, 0] *= 1000
    vectors = dict(enumerate(vectors.tolist()))
    embeddings_df = table(spark, vectors.items())
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 10 = 0"),
        embeddings_df,
        block_values=block_values,
    )
    assert_matches_brute_force(rows(result_df), vectors, every=10)


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_vector_rows = [
        (0, [1e300, 0.0]),
        (1, [3e-300, 4e-300]),
        (1, [3e-300, 4e-300]),
        (2, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, [*valid_vector_rows, *enumerate(invalid_vectors, 3)]), "vector"
    )
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id != 2"), embeddings_df
    )
    assert [(*row[:3], round(row[3], 12)) for row in rows(result_df)] == [
        (0, 1, 1, 0.6),
        (0, 2, 2, -1.0),
        (1, 1, 0, 0.6),
        (1, 2, 2, -0.6),
    ]


def test_handles_empty_queries_or_candidates(spark):
    single_row_df = table(spark, [(0, [1.0])])
    empty_df = table(spark, [])
    assert (
        rows(find_nearest_neighbours(single_row_df, empty_df))
        == rows(find_nearest_neighbours(empty_df, single_row_df))
        == []
    )


def test_query_has_full_recall_on_sample_data(spark, sample_dir):
    columns = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    ).to_pydict()
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_matches_brute_force(rows(result_df), dict(zip(*columns.values())), every=50)
