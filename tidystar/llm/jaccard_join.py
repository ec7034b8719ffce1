"""Jaccard similarity self-join of documents over word n-grams, using an LSH forest (Bawa et al., 2005).

Each tree is a trie over a few MinHash labels of every distinct text. A leaf's path is packed into one integer, so a
range sort of the paths orders all tries and keeps every subtree contiguous. Texts that share a prefix in any tree are
candidates and are compared exactly. The search starts with full paths and shortens the prefix adaptively, until the
recall estimated from the similarities found so far reaches the target. Each part of the forest stops independently
and counts each similarity class once, so a large cluster of near-duplicates can't end the search for other texts.

Pairs are never materialized as rows. Texts that are close in the forest are grouped into bounded *blocks*, and a text
*probes* each block in which it has a candidate. The probes between two blocks form one *tile*, whose task returns only
a link count and one connecting edge per text. A large cluster of near-duplicates is thus split into many small tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
)

from tidystar.llm import arrays
from tidystar.llm.arrays import RangeHasher, Texts
from tidystar.llm.workers import make_text_udf, sanitize_text
from tidystar.operators.components import connected_components
from tidystar.operators.joins import join_dimension
from tidystar.plans.sizing import get_shuffle_partitions, repartition_small_scan
from tidystar.plans.workspace import materialize, scratch_scope

# A path is the tree index followed by this many one-byte labels.
DEPTH = 7

BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 200_000
_MIN_BLOCK_TEXTS = 64

# The recall estimate assumes this many links at the threshold, so a few high-similarity links can't end the search.
_ASSUMED_THRESHOLD_LINKS = 1000
_COLUMN_CHUNK_SIZE = 4096
_LINKS_SCHEMA = "id bigint, root bigint, links bigint"


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity criteria and recall settings for the LSH forest search."""

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99999
    trees: int = 32

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and self.shingle_words > 0 and 0 < self.trees < 128
        ):
            raise ValueError(
                "the threshold must be in (0, 1], shingle_words positive, and trees from 1 to 127"
            )
        if self.chance(self.threshold, 1) < self.target_recall:
            raise ValueError("the target recall needs more trees at this threshold")

    def chance(self, similarity: float, depth: int) -> float:
        """Return the probability that two texts share a prefix of ``depth`` labels in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def shallowest(self) -> int:
        """The minimum search depth: the longest prefix that meets the target recall with all links at the threshold."""
        return max(
            depth
            for depth in range(1, DEPTH + 1)
            if self.chance(self.threshold, depth) >= self.target_recall
        )

    def depth_needed(
        self, links_by_similarity: list[tuple[float, float]], searched_depth: int
    ) -> int:
        """Estimate the longest prefix that meets the target recall, given the links found at ``searched_depth``.

        Each observed link is weighted by the inverse of its collision probability.
        """
        observed = [
            (max(similarity, self.threshold), count)
            for similarity, count in links_by_similarity
        ]
        similarities, counts = np.array(
            [*observed, (self.threshold, _ASSUMED_THRESHOLD_LINKS)]
        ).T
        estimated_counts = counts / self.chance(similarities, searched_depth)
        for depth in range(searched_depth, self.shallowest, -1):
            if (
                np.average(self.chance(similarities, depth), weights=estimated_counts)
                >= self.target_recall
            ):
                return depth
        return self.shallowest

    def sketch(self, column: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count and its path in every tree. A text with no words has no paths."""
        texts = Texts.of(column)
        words = texts.words()
        word_counts = np.diff(words.offsets)
        widths = np.minimum(word_counts, self.shingle_words)
        counts = np.where(widths > 0, word_counts - widths + 1, 0)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        shingles = RangeHasher(texts.word_names(words))(
            starts, starts + np.repeat(widths, counts)
        ).astype(np.uint32)

        text_offsets = arrays.counts_to_offsets(counts)[:-1][counts > 0]
        factors = (
            arrays.mix64(np.arange(1, self.trees * DEPTH + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.stack(
            [
                np.minimum.reduceat(shingles * factor, text_offsets)
                for factor in factors
            ],
            axis=1,
        )
        labels = (
            (arrays.mix64(minhashes.astype(np.uint64)) >> 56)
            .view(np.int64)
            .reshape(-1, self.trees, DEPTH)
        )
        paths = np.arange(self.trees) << 8 * DEPTH | (
            labels << 8 * np.arange(DEPTH)
        ).sum(axis=2)
        paths = arrays.list_array(
            arrays.counts_to_offsets((counts > 0) * self.trees), paths.ravel()
        )
        return pa.StructArray.from_arrays([counts, paths], ["size", "paths"])

    def leaves_in_company(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Keep sorted leaves that share a long enough prefix with a neighbor, adding the prefix length as ``reach``.

        The first and last leaf of a batch are always kept, because one of their neighbors is outside the batch.
        """
        for leaves in batches:
            paths = leaves["path"].to_numpy()
            adjacent_xor = np.concatenate([[0], paths[1:] ^ paths[:-1], [0]])
            prefix_lengths = DEPTH - np.searchsorted(
                1 << 8 * np.arange(DEPTH), adjacent_xor, "right"
            )
            match_depths = np.maximum(prefix_lengths[:-1], prefix_lengths[1:]).astype(
                np.int32
            )
            yield leaves.append_column("reach", pa.array(match_depths)).filter(
                match_depths >= self.shallowest
            )

    def _shingle_numbers(self, texts: list[bytes]) -> list[np.ndarray]:
        """Dictionary-encode each text's distinct shingles. Ids come from the exact words, so they can't collide."""
        shingle_ids: dict[tuple, int] = {}
        result = []
        for words in map(bytes.split, texts):
            shingles = set(
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                )
            )
            result.append(
                np.array(
                    [
                        shingle_ids.setdefault(shingle, len(shingle_ids))
                        for shingle in shingles
                    ]
                )
            )
        return result

    def _descend(
        self, ids: np.ndarray, depths: np.ndarray, edge_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a tile's adjacency matrix and component roots, shortening the prefix until the target recall is met.

        In the recall estimate, the members of a class share the weight of one link, each at its lowest similarity.
        """
        searched_depth = DEPTH + 1
        depth = int(depths.max())
        while depth < searched_depth:
            adjacency = (edge_weights > 0) & np.outer(depths >= depth, depths >= depth)
            roots = _min_component_ids(ids, adjacency)
            if depth <= depths.min():
                break
            has_links = adjacency.any(axis=1)
            _, class_idx, sizes = np.unique(
                roots[has_links], return_inverse=True, return_counts=True
            )
            min_similarities = edge_weights.min(axis=1, where=adjacency, initial=1)[
                has_links
            ]
            searched_depth = depth
            depth = self.depth_needed(
                list(zip(min_similarities, 1 / sizes[class_idx])), depth
            )
        return adjacency, roots

    def compare(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's two sides by exact Jaccard similarity and return each linked text's root and link count."""
        ids, copies, side, depths = (
            tile[name].to_numpy() for name in ("id", "copies", "side", "depth")
        )
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        shingles = self._shingle_numbers(tile["text"].to_pylist())
        sizes = np.array([len(text_shingles) for text_shingles in shingles])
        intersection = _count_shared_shingles(
            arrays.parent_indices(sizes), np.concatenate(shingles), left, right
        )
        similarity = intersection / (sizes[left, None] + sizes[right] - intersection)
        is_link = (similarity >= self.threshold) & (left[:, None] != right)

        edge_weights = np.zeros((len(ids), len(ids)), np.float32)
        edge_weights[np.ix_(left, right)] = similarity * is_link
        adjacency, roots = self._descend(
            ids, depths, np.maximum(edge_weights, edge_weights.T)
        )
        result = {
            "id": ids,
            "root": roots,
            "links": np.einsum("ij,j->i", adjacency, copies),
        }
        return pa.table(result).filter(adjacency.any(axis=1))


def _count_shared_shingles(
    text_idx: np.ndarray, shingle_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of different left and right texts, using binary matrix products."""
    is_shared = np.bincount(shingle_ids) > 1
    rows = text_idx[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    counts = np.zeros((len(left), len(right)))
    num_columns = int(is_shared.sum())
    for start in range(0, num_columns, _COLUMN_CHUNK_SIZE):
        matrix = np.zeros(
            (text_idx[-1] + 1, min(_COLUMN_CHUNK_SIZE, num_columns - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _COLUMN_CHUNK_SIZE)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += matrix[left] @ matrix[right].T
    return counts


def _min_component_ids(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest id in each row's connected component, given an adjacency matrix."""
    roots = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _ancestor_at_depth(depth: str | int) -> Column:
    """Return a leaf's ancestor at ``depth`` by masking out the lower labels of its path."""
    return expr(f"path & shiftleft(-1L, 8 * ({DEPTH} - {depth}))").alias("node")


def _assign_blocks(
    leaves: DataFrame, config: LSHForestConfig, block_texts: int
) -> DataFrame:
    """Assign each text to a ``block``, keyed by the smallest id in any of its LSH buckets.

    Large groups are salted into enough blocks to bound the tile size and to spread their tiles across all tasks.
    """
    leaves = leaves.select("id", "size", _ancestor_at_depth(config.shallowest))
    min_ids = materialize(leaves.groupBy("node").agg(F.min("id").alias("home")))
    block_keys = (
        join_dimension(leaves, min_ids, "node", spread_by="id")
        .groupBy("id", "size")
        .agg(F.min("home").alias("home"))
    )
    block_keys = materialize(block_keys)
    blocks_for_parallelism = math.isqrt(2 * get_shuffle_partitions(leaves.sparkSession))
    num_parts_expr = f"""greatest(
        ceil(count(*) / {block_texts}), ceil(sum(size) / {BLOCK_SHINGLES}),
        least(count(*) div {_MIN_BLOCK_TEXTS}, {blocks_for_parallelism})) AS parts"""
    large_groups = materialize(
        block_keys.groupBy("home").agg(expr(num_parts_expr)).filter("parts > 1")
    )
    block_expr = "struct(home, pmod(xxhash64(id), coalesce(parts, 1)) AS part) AS block"
    return join_dimension(block_keys, large_groups, "home", spread_by="id").selectExpr(
        "id", block_expr
    )


def _assign_probes(
    leaves: DataFrame, blocks: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Collect each text's probes as ``visits``: one tile per candidate block, with the longest matching prefix."""
    depths = explode(sequence(lit(config.shallowest), "reach")).alias("depth")
    nodes = (
        leaves.join(blocks, "id")
        .select("*", depths)
        .select("id", "block", "depth", _ancestor_at_depth("depth"))
    )
    nodes = materialize(nodes)
    node_blocks = nodes.groupBy("depth", "node").agg(
        collect_set("block").alias("blocks")
    )
    node_blocks = materialize(node_blocks.filter("size(blocks) > 1"))
    cross_block = join_dimension(
        nodes, node_blocks, ["depth", "node"], how="inner", spread_by="id"
    ).drop("node")
    same_block = nodes.selectExpr("id", "block", "depth", "array(block) AS blocks")
    return (
        cross_block.union(same_block)
        .groupBy("id", "block", "depth")
        .agg(expr("array_distinct(flatten(collect_set(blocks))) AS blocks"))
        .selectExpr("id", "block", "depth", "explode(blocks) AS other")
        .selectExpr(
            "id",
            "depth",
            "struct(least(block, other) AS a, greatest(block, other) AS b) AS tile",
            "int(block > other) - int(block < other) AS side",
        )
        .repartition("tile")
        .groupBy("tile", "id", "side")
        .agg(F.max("depth").alias("depth"))
        .groupBy("id")
        .agg(collect_list(struct("tile", "side", "depth")).alias("visits"))
    )


def _search_tiles(candidates: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Find the links in each tile. Each tile picks its search depth from its own recall estimate."""
    probes = candidates.selectExpr("id", "copies", "text", "inline(visits)")
    tiles = probes.repartition(
        get_shuffle_partitions(candidates.sparkSession), "tile"
    ).groupBy("tile")
    return materialize(
        tiles.applyInArrow(lambda tile: config.compare(tile), _LINKS_SCHEMA)
    )


def find_similarity_classes(
    docs: DataFrame,
    config: LSHForestConfig = LSHForestConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each document's link count (``n_links``) and the smallest id in its connected component (``class_id``).

    Two documents are linked if the Jaccard similarity of their shingle sets is greater than or equal to
    ``config.threshold``. Words are split on ASCII whitespace and compared without normalization. Exact duplicates are
    searched once, but each copy counts as a separate link.

    A text shorter than the shingle size has one shingle, and a null, empty or blank text has no links. Texts are never
    truncated. Rows with a null id are excluded. Rows that share an id are deduplicated to the text with the smallest
    SHA-256. Other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    rows = docs.select(
        col(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    rows = repartition_small_scan(rows.filter("id IS NOT NULL"), "id").withColumn(
        "digest", unhex(sha2("text", 256))
    )
    sketch_udf = make_text_udf(
        spark, config.sketch, "size bigint, paths array<bigint>", size=512 << 10
    )
    with scratch_scope(spark):
        sketches = rows.select(
            "id", struct("digest", sketch_udf("text").alias("sketch")).alias("own")
        )
        sketches = materialize(
            sketches.groupBy("id").agg(F.min("own").alias("own")).select("id", "own.*")
        )
        distinct = sketches.filter("sketch.size > 0").groupBy("digest")
        distinct = materialize(
            distinct.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )

        leaves = sketches.join(distinct, "id", "semi").selectExpr(
            "id", "sketch.size", "explode(sketch.paths) AS path"
        )
        sorted_leaves = leaves.repartitionByRange("path", "id").sortWithinPartitions(
            "path"
        )
        leaves = materialize(
            sorted_leaves.mapInArrow(
                config.leaves_in_company, "id long, size long, path long, reach int"
            )
        )

        probes = _assign_probes(
            leaves, _assign_blocks(leaves, config, block_texts), config
        ).join(distinct, "id")
        candidates = rows.join(materialize(probes), ["id", "digest"]).dropDuplicates(
            ["id", "digest"]
        )
        links = _search_tiles(
            materialize(
                candidates.selectExpr("id", "copies", "binary(text)", "visits")
            ),
            config,
        )

        components = connected_components(
            links.filter("id != root").selectExpr("id AS a", "root AS b").distinct()
        )
        class_ids = materialize(
            components.groupBy("component").agg(F.min("node").alias("class_id"))
        )
        classes = join_dimension(
            components, class_ids, "component", spread_by="node"
        ).selectExpr("node AS id", "class_id")
        degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
        by_digest = distinct.join(classes, "id", "left").join(degrees, "id", "left")
        by_digest = by_digest.selectExpr(
            "digest",
            "nvl(class_id, id) AS class_id",
            "copies - 1 + nvl(links, 0) AS links",
        )
        result = join_dimension(
            sketches.select("id", "digest"), by_digest, "digest", spread_by="id"
        ).select(
            col("id").alias(id_column),
            expr("nvl(class_id, id) AS class_id"),
            expr("nvl(links, 0) AS n_links"),
        )
        return materialize(result, outlive_scope=True)


def drop_near_duplicates(
    docs: DataFrame,
    config: LSHForestConfig = LSHForestConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_similarity_classes` class, plus all rows with a null id.

    If several rows share that smallest id, the one whose text has the smallest SHA-256 is kept. Columns are unchanged.
    """
    classes = find_similarity_classes(
        docs, config, id_column=id_column, text_column=text_column
    )
    canonical_docs = docs.join(
        classes.filter(col(id_column) == col("class_id")).select(id_column),
        id_column,
        "semi",
    )
    window = Window.partitionBy(id_column).orderBy(
        sha2(sanitize_text(text_column), 256)
    )
    ranked = canonical_docs.select(
        struct("*").alias("row"), row_number().over(window).alias("number")
    )
    return docs.filter(col(id_column).isNull()).unionByName(
        ranked.filter("number = 1").select("row.*")
    )
