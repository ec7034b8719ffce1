"""Nearest neighbour search by cosine similarity, using a block matrix join over int8-quantized vectors.

Queries and candidates are hash-partitioned into bounded blocks, and each pair of blocks is one cogroup. Within a
cogroup, tiled int8 matrix products approximate every cosine with a known error bound. Only pairs whose upper bound
reaches a query's k-th best lower bound are rescored in double precision, and heaps merge the per-block top-k results.
The bounds are guaranteed, so the result matches a brute-force search.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from tidystar.llm import arrays
from tidystar.llm.workers import prepare_executors
from tidystar.plans.sizing import get_shuffle_partitions

# Target number of vector components per block.
BLOCK_VALUES = 1 << 21

_MIN_BLOCK_ROWS = 128
_TILE_QUERIES, _TILE_CANDIDATES = 256, 2048
_ROUNDING_TOLERANCE = 1e-9


def _index_within_run(values: np.ndarray) -> np.ndarray:
    return arrays.concat_ranges(0, arrays.runs(arrays.run_start_mask(values))[1])


class _Block(NamedTuple):
    """Vectors with their norms and int8 quantization: ``scale * code`` is within ``error`` of the unit vector."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, most_copies: float = math.inf) -> "_Block":
        """Build a block deduplicated by id, keeping only the ``most_copies`` smallest ids among identical vectors."""
        ids = table["id"].to_numpy()
        vectors = (
            pc.list_flatten(table["vector"])
            .to_numpy()
            .astype(np.float64)
            .reshape(len(ids), -1)
        )
        _, group_ids = np.unique(
            vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
        )
        indices = np.lexsort((group_ids, ids))
        indices = indices[arrays.run_start_mask(ids[indices])]
        indices = indices[np.argsort(group_ids[indices], kind="stable")]
        indices = indices[_index_within_run(group_ids[indices]) < most_copies]

        # Scaling by a power of two preserves cosines and keeps the squares from overflowing.
        max_abs, exponents = np.frexp(np.abs(vectors[indices]).max(axis=1))
        vectors = np.ldexp(vectors[indices], -exponents[:, None])
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        step_sizes = max_abs / 127
        codes = np.rint(vectors / step_sizes[:, None]).astype(np.int8)
        errors = (
            np.linalg.norm(vectors - codes * step_sizes[:, None], axis=1) / norms
            + _ROUNDING_TOLERANCE
        )
        return cls(ids[indices], vectors, norms, codes, step_sizes / norms, errors)

    def tiles(self, size: int) -> Iterator["_Block"]:
        for start in range(0, len(self.ids), size):
            yield _Block(*(field[start : start + size] for field in self))


def _cosine_bounds(
    queries: _Block, candidates: _Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds for each cosine in a tile. Self-matches get negative infinity."""
    # BLAS has no integer matrix multiplication, but floats represent these sums of int8 products exactly.
    dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    cosines = (
        queries.codes.astype(dtype)
        @ candidates.codes.astype(dtype).T
        * queries.scales[:, None]
    )
    cosines *= candidates.scales
    cosines[queries.ids[:, None] == candidates.ids] = -np.inf
    errors = np.outer(1 + queries.errors, 1 + candidates.errors) - 1
    return cosines - errors, cosines + errors


def _cosine_similarities(
    queries: _Block, candidates: _Block, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows))
    chunk_size = max(1, (1 << 18) // queries.vectors.shape[1])
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(rows), chunk_size)
    ):
        scores[chunk] = (
            queries.vectors[rows[chunk]] * candidates.vectors[columns[chunk]]
        ).sum(axis=1)
    return scores / (queries.norms[rows] * candidates.norms[columns])


def _top_k_for_block_pair(
    k: int, query_rows: pa.Table, candidate_rows: pa.Table
) -> Iterator[tuple[int, int, float]]:
    """Yield the top ``k`` candidates for each query in a pair of blocks."""
    candidate_block = _Block.of(candidate_rows, most_copies=k + 1)
    for queries in _Block.of(query_rows).tiles(_TILE_QUERIES):
        heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        top_lower_bounds = np.full((len(queries.ids), k), -2.0)
        for candidates in candidate_block.tiles(_TILE_CANDIDATES):
            lower_bounds, upper_bounds = _cosine_bounds(queries, candidates)
            top_lower_bounds = np.partition(
                np.hstack([top_lower_bounds, lower_bounds]), -k, axis=1
            )[:, -k:]
            rows, columns = np.nonzero(upper_bounds >= top_lower_bounds[:, :1])
            scores = _cosine_similarities(queries, candidates, rows, columns)
            for row, score, candidate_id in zip(
                rows.tolist(), scores.tolist(), candidates.ids[columns].tolist()
            ):
                (heapq.heappush if len(heaps[row]) < k else heapq.heappushpop)(
                    heaps[row], (score, -candidate_id)
                )
        for query_id, heap in zip(queries.ids.tolist(), heaps):
            yield from ((query_id, -negated_id, score) for score, negated_id in heap)


def _merge(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge per-block results into a ranked top ``k`` for each query. The input must be sorted by query id."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    ranked = (
        (query_id, rank, candidate_id, score)
        for query_id, group in groupby(rows, itemgetter(0))
        for rank, (_, candidate_id, score) in enumerate(
            heapq.nsmallest(k, group, lambda row: (-row[2], row[1])), 1
        )
    )
    row_type = pa.struct(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "id": pa.int64(),
            "score": pa.float64(),
        }
    )
    while chunk := list(islice(ranked, 10_000)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    df = df.filter(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
    return df.withColumn("dimensions", F.size("vector"))


def _assign_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` candidates for each query by cosine similarity.

    The output columns are ``query_id``, a 1-based ``rank``, the candidate's id and ``score``. Ties go to the smaller
    id, and candidates with the query's id are excluded. If there are fewer than ``k`` candidates, all are returned.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite value.
    Only vectors of the same dimension are compared, and they are deduplicated by id deterministically. Other columns
    are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    prepare_executors(spark)
    queries, candidates = (
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    (_, num_query_values), (num_candidates, num_candidate_values) = (
        df.selectExpr("count(*)", "nvl(sum(dimensions), 1)").first()
        for df in (queries, candidates)
    )
    num_query_blocks = math.ceil(num_query_values / block_values)
    num_candidate_blocks = max(
        math.ceil(num_candidate_values / block_values),
        min(get_shuffle_partitions(spark), num_candidates // _MIN_BLOCK_ROWS),
    )

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        top_k = (
            _top_k_for_block_pair(k, query_rows, candidate_rows)
            if len(query_rows) and len(candidate_rows)
            else ()
        )
        row_type = pa.struct(
            {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_struct_array(pa.array(list(top_k), row_type))

    join_keys = ("dimensions", "across", "down")
    queries = queries.withColumn(
        "across", _assign_block_id(num_query_blocks)
    ).withColumn("down", _explode_block_ids(num_candidate_blocks))
    candidates = candidates.withColumn(
        "across", _explode_block_ids(num_query_blocks)
    ).withColumn("down", _assign_block_id(num_candidate_blocks))
    return (
        queries.groupBy(*join_keys)
        .cogroup(candidates.groupBy(*join_keys))
        .applyInArrow(search_block_pair, "query_id bigint, id bigint, score double")
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            partial(_merge, k), "query_id bigint, rank int, id bigint, score double"
        )
        .withColumnRenamed("id", id_column)
    )
