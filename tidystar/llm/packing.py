"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built from the length histogram alone, so its size depends on the sequence length and not on the
corpus size. It maps rank ranges of each length to sequences, and is joined back to the pieces on length and rank.
"""

import heapq
import json
import os
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline_outer,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidystar.llm import arrays
from tidystar.llm.arrays import Texts
from tidystar.llm.word_cache import WordCache, is_safe_split_point
from tidystar.llm.workers import make_text_udf
from tidystar.plans.sizing import get_shuffle_partitions, repartition_small_scan
from tidystar.plans.workspace import materialize

_PIECES_SCHEMA = "array<struct<start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint, ids: array<int>>>"
_WORDS_PER_CALL = 64
_SALTS_PER_PARTITION = 2
_MAX_BROADCAST_PLACEMENTS = 500_000


class Placement(NamedTuple):
    """Maps ``count`` pieces of one length, from ``first_rank``, to consecutive sequences from ``first_sequence``."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Assign pieces to the shortest packs in descending order of length, opening new packs when none has room.

    Packs with the same pattern of lengths share one heap entry, ``(used_tokens, first_sequence, count)``. Adding a
    length to only some of them splits the entry in two. Each length splits at most one entry and opens at most one,
    so there are never more than ``2 * capacity`` patterns.
    """
    patterns: list[tuple[int, int, int]] = []
    num_sequences = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            if patterns and patterns[0][0] + length <= capacity:
                used_tokens, first_sequence, count = heapq.heappop(patterns)
            else:
                used_tokens = 0
                first_sequence = num_sequences
                count = -(-remaining // (capacity // length))
                num_sequences += count
            num_placed = min(count, remaining)
            yield Placement(length, rank, num_placed, first_sequence, used_tokens)
            rank += num_placed
            heapq.heappush(patterns, (used_tokens + length, first_sequence, num_placed))
            if num_placed < count:
                heapq.heappush(
                    patterns,
                    (used_tokens, first_sequence + num_placed, count - num_placed),
                )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and all(token["special"] for token in definition.get("added_tokens", ()))
    )


@lru_cache(1)
def _get_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a single-threaded encoder that maps texts to flattened token ids and per-text offsets."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(ids), np.int32
        ), arrays.counts_to_offsets([len(row) for row in ids])

    if not _is_plain_byte_level(json.loads(definition)):
        return encode_texts
    length_by_id = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    token_byte_lengths = np.array(
        [length_by_id.get(token_id, 0) for token_id in range(max(length_by_id) + 1)]
    )

    def encode_words(words: pa.Array) -> pa.Array:
        """Encode words, concatenating them at safe split points to amortize the high per-call overhead."""
        data, offsets = Texts.of(words)
        starts = offsets[:-1]
        chunk_starts = starts[
            ~is_safe_split_point(data, starts)
            | (np.arange(len(starts)) % _WORDS_PER_CALL == 0)
        ]
        ids, _ = encode_texts(
            Texts(data, np.append(chunk_starts, len(data))).to_arrow()
        )
        token_offsets = np.searchsorted(
            arrays.counts_to_offsets(token_byte_lengths[ids]), offsets
        )
        return (
            Texts(ids.view(np.uint8), 4 * token_offsets)
            .to_arrow()
            .view(pa.large_binary())
        )

    return WordCache(encode_words).encode


def _tokenize_and_split(
    definition: str, capacity: int, end_id: int, texts: pa.Array
) -> pa.ListArray:
    ids, offsets = _get_encoder(definition)(texts)
    ids, doc_tokens = (
        np.insert(ids, offsets[1:], end_id).astype("<i4", copy=False),
        np.diff(offsets) + 1,
    )
    piece_counts = -(-doc_tokens // capacity)
    starts = arrays.concat_ranges(0, piece_counts) * capacity
    doc_tokens = np.repeat(doc_tokens, piece_counts)
    lengths = np.minimum(doc_tokens - starts, capacity)
    piece_offsets = arrays.counts_to_offsets(lengths)
    checksums = [zlib.crc32(piece) for piece in np.split(ids, piece_offsets[1:-1])]
    fields = [
        starts,
        lengths,
        checksums,
        doc_tokens,
        arrays.list_array(piece_offsets, ids),
    ]
    pieces = pa.StructArray.from_arrays(
        fields, ["start", "length", "ids_crc32", "doc_tokens", "ids"]
    )
    return arrays.list_array(arrays.counts_to_offsets(piece_counts), pieces)


def _rank_pieces_by_length(pieces: DataFrame) -> DataFrame:
    """Add a 0-based rank within each length. The key is salted to spread common lengths across tasks and avoid skew."""
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(pieces.sparkSession)
    salted = pieces.withColumn(
        "lane", pmod(xxhash64("id", "start", "ids_crc32"), lit(num_salts))
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS before"
    )
    salt_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .selectExpr("length", "lane", offset_expr)
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "lane").orderBy("id", "start", "ids_crc32")
    )
    return salted.join(salt_offsets, ["length", "lane"]).withColumn(
        "rank", col("before") + local_rank - 1
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full sequences and a remainder. Returns one row per piece:
    the document id, the piece's ``start`` in the document, its ``length``, ``ids_crc32`` (over little-endian 32-bit
    ids), ``doc_tokens``, the 0-based ``sequence_id``, the ``offset`` in that sequence, and the ``ids``. Token ids are
    shuffled only if the caller selects them.

    ``tokenizer_path`` is a local ``tokenizers`` file; special token strings are encoded as ordinary text. A null or
    empty text yields only ``end_id``. Every row is packed, even with a null or duplicate id. Pieces of equal length
    are ranked by hash, so the output is deterministic for the same settings. Other columns are ignored, and empty
    input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenize_udf = make_text_udf(
            spark,
            partial(_tokenize_and_split, file.read(), capacity, end_id),
            _PIECES_SCHEMA,
            size=8 << 20,
        )
    texts = repartition_small_scan(
        docs.select(col(id_column).alias("id"), col(text_column).alias("text")), "id"
    )
    pieces = materialize(texts.select("id", inline_outer(tokenize_udf("text"))))

    placements = list(
        plan_packing(dict(pieces.groupBy("length").count().collect()), capacity)
    )
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = spark.createDataFrame(
        pa.table(list(columns), Placement._fields)
    ).withColumnRenamed("length", "planned")
    if len(placements) <= _MAX_BROADCAST_PLACEMENTS:
        plan = broadcast(plan)
    placed = _rank_pieces_by_length(pieces).join(
        plan,
        expr("length = planned AND rank >= first_rank AND rank < first_rank + count"),
    )
    sequence_id = expr("first_sequence + rank - first_rank AS sequence_id")
    piece_columns = ("start", "length", "ids_crc32", "doc_tokens")
    return placed.select(
        col("id").alias(id_column), *piece_columns, sequence_id, "offset", "ids"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``n_tokens``, piece ``offsets`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    padding_expr = f"array_repeat({pad_id}, int(if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens)))"
    ids_expr = f"concat(flatten(pieces.ids), {padding_expr}) AS ids"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "pieces.offset AS offsets", ids_expr
    )
