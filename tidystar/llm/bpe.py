"""Linear-time byte-level BPE encoding, and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: running BPE on the pair's
concatenated bytes yields the same two tokens. The encoder therefore doesn't need to apply merges. An Aho-Corasick
automaton finds the tokens that start at each byte, and the encoder greedily picks the longest one compatible with the
previous token, backtracking if there is none. Each prefix has a unique encoding, so no position is reached twice. The
automaton operates on strings, so bytes are represented as Latin-1 characters.
"""

import base64
import math
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tidystar.llm import arrays
from tidystar.llm.word_cache import WordCache
from tidystar.llm.workers import prepare_executors, make_text_udf

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REMEMBERED_PIECES = 300_000
_REMEMBERED_PAIRS = 200_000
_LONGEST_REMEMBERED = 64


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file (one base64 token and its rank per line) and the pre-tokenization pattern."""

    ranks: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local rank file. Its contents are shipped to executors, so they don't need access to the file."""
        with open(path, "rb") as file:
            return cls(file.read(), pattern)

    def tokens(self) -> dict[bytes, int]:
        """Return a mapping from each token to its rank, which is also its id."""
        lines = (line.rpartition(b" ") for line in self.ranks.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, _, rank in lines}


class Encoder:
    """BPE encoder for a single vocabulary, with bounded caches for token pairs, pieces and words."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in vocabulary.tokens().items()
        }
        if not all(chr(value) in self._ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._automaton = ahocorasick.Automaton()
        # Maps a token to its final merge (rank, left, right). Only covers tokens whose merge ranks are non-decreasing.
        self._made_by = {chr(value): (-1, "", "") for value in range(256)}
        for token in self._ranks:
            parts, merges = self._merge(token)
            if parts == [token]:
                self._automaton.add_word(token, (len(token) - 1, token))
                if merges and all(
                    earlier[0] <= later[0] for earlier, later in pairwise(merges)
                ):
                    self._made_by[token] = merges[-1]
        self._automaton.make_automaton()

        self._split = regex.compile(vocabulary.pattern).findall
        self._compatible = lru_cache(_REMEMBERED_PAIRS)(self._stay_apart)
        self._piece_ids = lru_cache(_REMEMBERED_PIECES)(self._encode_piece)
        self._words = (
            WordCache(self._encode_each)
            if vocabulary.pattern == SPLIT_PATTERN
            else None
        )

    def _merge(self, text: str) -> tuple[list[str], list[tuple[int, str, str]]]:
        """Run naive BPE and return the final parts and the merges applied. Meant for inputs of at most two tokens."""
        parts = list(text)
        merges = []
        get_rank = self._ranks.get
        pair_ranks = [get_rank(a + b, math.inf) for a, b in pairwise(parts)]
        while pair_ranks and (min_rank := min(pair_ranks)) < math.inf:
            idx = pair_ranks.index(min_rank)
            merges.append((pair_ranks.pop(idx), parts[idx], parts[idx + 1]))
            parts[idx] += parts.pop(idx + 1)
            if idx > 0:
                pair_ranks[idx - 1] = get_rank(parts[idx - 1] + parts[idx], math.inf)
            if idx < len(pair_ranks):
                pair_ranks[idx] = get_rank(parts[idx] + parts[idx + 1], math.inf)
        return parts, merges

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check compatibility: undo boundary merges in reverse, verifying that no cross-boundary merge applies first."""
        last_merge = self._made_by
        get_rank = self._ranks.get
        limit = math.inf
        if left not in last_merge or right not in last_merge:
            return self._merge(left + right)[0] == [left, right]
        (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
            last_merge[left],
            last_merge[right],
        )
        while get_rank(left + right, limit) >= limit:
            if left_rank > right_rank:
                limit, left, (left_rank, _, left_suffix) = (
                    left_rank,
                    left_suffix,
                    last_merge[left_suffix],
                )
            elif right_rank >= 0:
                limit, right, (right_rank, right_prefix, _) = (
                    right_rank + 1,
                    right_prefix,
                    last_merge[right_prefix],
                )
            else:
                return True
        return False

    def _backtrack(self, piece: str) -> list[str]:
        candidates: list[list[str]] = [[] for _ in piece]
        for match_end, (offset, token) in self._automaton.iter(piece):
            candidates[match_end - offset].append(token)
        tokens = []
        pos = 0
        end = len(piece)
        is_compatible = self._compatible
        while pos < end:
            if not candidates[pos]:
                pos -= len(tokens.pop())
                continue
            longest = candidates[pos].pop()
            if not pos or is_compatible(tokens[-1], longest):
                tokens.append(longest)
                pos += len(longest)
        return tokens

    def _encode_piece(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        tokens = (
            [latin1_piece]
            if latin1_piece in self._ranks
            else self._backtrack(latin1_piece)
        )
        return array("i", [self._ranks[token] for token in tokens]).tobytes()

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as packed 32-bit integers."""
        cached = self._piece_ids
        uncached = self._encode_piece
        ids = [
            b"".join(
                [
                    (
                        cached(piece)
                        if len(piece) <= _LONGEST_REMEMBERED
                        else uncached(piece)
                    )
                    for piece in pieces
                ]
            )
            for pieces in map(self._split, texts.to_pylist())
        ]
        return pa.array(ids, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._words:
            ids, offsets = self._words.encode(texts)
            return arrays.list_array(offsets, ids)
        data, offsets = arrays.Texts.of(self._encode_each(texts))
        return arrays.list_array(offsets // 4, data.view(np.int32))


@lru_cache(1)
def _get_encoder(vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary)


@lru_cache(1)
def _tokens_by_id(vocabulary: Vocabulary) -> pa.BinaryArray:
    """Build a token lookup array indexed by id, with nulls for unused ids and a trailing null sentinel."""
    tokens = {rank: token for token, rank in vocabulary.tokens().items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Add or replace ``ids_column`` with each text's token ids, without truncation. Other columns pass through.

    Each match of the split pattern is encoded separately, and special tokens are treated as plain text. Null or empty
    text yields no ids. Rows are encoded independently: duplicates get the same ids and empty input gives empty output.
    """
    encode_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _get_encoder(vocabulary).encode(texts),
        "array<int>",
        size=8 << 20,
    )
    return docs.withColumn(ids_column, encode_udf(text_column))


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add or replace ``output_column`` with the bytes decoded from each array of token ids.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    prepare_executors(docs.sparkSession)

    def decode_batch(ids: pa.Array) -> pa.Array:
        tokens = _tokens_by_id(vocabulary)
        indices = np.minimum(
            ids.flatten().fill_null(-1).to_numpy().astype(np.uint64), len(tokens) - 1
        )
        offsets = arrays.counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(arrays.list_array(offsets, tokens.take(indices)), b""),
            None,
        )

    return docs.withColumn(output_column, arrow_udf(decode_batch, "binary")(ids_column))
