"""Remove duplicate word sequences using recompression (Jez, 2015).

Each level of recompression first replaces every run of one symbol with a new symbol. It then partitions the alphabet
into left and right symbols and replaces every left-right pair. A new symbol is identified by a hash of what it
replaces, and one bit of that hash decides its side, so all tasks agree on both without a shared dictionary.

Only the ends of a passage can merge with the surrounding context. Its *interior* symbols are the same wherever it
occurs, so two identical word windows have the same longest interior symbol:

1. A corpus-wide count finds which of these symbols occur more than once. Only their windows can be duplicates.
2. Each candidate window is verified: it is a duplicate if its symbol occurs elsewhere with the same left and right
   context (its flanks).
3. The duplicates are sent back to their shards and removed.

A shard sends each distinct symbol and window once, and windows are partitioned by symbol and context together, so
neither a common phrase nor a large group of duplicates causes skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidystar.llm import arrays
from tidystar.llm.arrays import (
    GOLDEN_GAMMA,
    RangeHasher,
    Texts,
    run_start_mask,
    runs,
    mix64,
)
from tidystar.llm.shards import MESSAGE_SCHEMA, SHARD_BYTES, Census, Route, Shards

_INFINITE_DISTANCE = 2**30


class Symbols(NamedTuple):
    """Symbols that span words ``[start, end)`` and are interior to any passage containing ``[low, high)``.

    ``name`` holds the hash that identifies each symbol.
    """

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field.take(indices) for field in self))

    def neighbours_context(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous symbol's ``low`` and the next symbol's ``high`` for each symbol."""
        return np.append(np.int32(-_INFINITE_DISTANCE), self.low[:-1]), np.append(
            self.high[1:], np.int32(_INFINITE_DISTANCE - 1)
        )

    def merged(
        self, is_group_start: np.ndarray, level: int
    ) -> tuple["Symbols", np.ndarray]:
        """Merge each flagged run or pair into one symbol. Return all symbols and the indices of the new ones."""
        first, sizes = runs(is_group_start)
        last = first + sizes - 1
        new_indices = np.flatnonzero(sizes > 1)
        hashes = self.name[first]
        size_and_level = (sizes[new_indices] << 8 | level).view(np.uint64)
        hashes[new_indices] = mix64(
            (hashes[new_indices] + size_and_level) * GOLDEN_GAMMA
            + self.name[last[new_indices]]
        )
        return (
            Symbols(
                hashes,
                self.start[first],
                self.end[last],
                self.low[first],
                self.high[last],
            ),
            new_indices,
        )


def _compress_runs(
    symbols: Symbols, words: np.ndarray, level: int
) -> tuple[Symbols, np.ndarray]:
    """Merge each run of identical symbols.

    A run's end is determined if the next symbol is known, or if the next word cannot start another repetition.
    """
    _, start, end, low, high = symbols
    prev_low, next_high = symbols.neighbours_context()
    low = np.where(
        words.take(start - 1) != words.take(end - 1),
        np.minimum(low, start - 1),
        prev_low,
    )
    high = np.where(
        words.take(end, mode="clip") != words.take(start),
        np.maximum(high, end + 1),
        next_high,
    )
    return symbols._replace(low=low, high=high).merged(
        run_start_mask(symbols.name), level
    )


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair of symbols.

    A right symbol's start is determined only if the previous symbol is known, and a left symbol's end only if the
    next one is.
    """
    is_left = symbols.name & np.uint64(1 << level % 64) != 0
    prev_low, next_high = symbols.neighbours_context()
    bounded = symbols._replace(
        low=np.where(is_left, symbols.low, prev_low),
        high=np.where(is_left, next_high, symbols.high),
    )
    return bounded.merged(np.append(True, is_left[1:] | ~is_left[:-1]), level)


def iter_interior_symbols(words: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield, level by level, the symbols that are interior to some window of a sequence of word hashes."""
    positions = np.arange(len(words) + 1, dtype=np.int32)
    symbols = Symbols(
        words, positions[:-1], positions[1:], positions[:-1], positions[1:]
    )
    yield symbols
    # Each level shortens the sequence by a quarter. Symbols longer than a quarter of a window are rarely interior.
    for level in range(math.ceil(math.log(window / 4, 4 / 3))):
        symbols, new_indices = _compress_runs(symbols, words, level)
        yield symbols.take(
            new_indices[symbols.high[new_indices] - symbols.low[new_indices] <= window]
        )
        symbols, new_indices = _compress_pairs(symbols, level)
        yield symbols.take(
            new_indices[symbols.high[new_indices] - symbols.low[new_indices] <= window]
        )


def find_longest_interior_symbols(
    words: np.ndarray, window: int
) -> tuple[Symbols, np.ndarray]:
    """Return the symbols and, per window start, the index of the longest interior one. Ties go to the newest symbol."""
    symbols = Symbols(*map(np.concatenate, zip(*iter_interior_symbols(words, window))))
    priority = (symbols.end - symbols.start).astype(np.int64) << 32 | np.arange(
        len(symbols.name)
    )
    first_window = np.maximum(symbols.high - window, 0)[len(words) :]
    last_window = symbols.low[len(words) :]

    # Reverse sparse table: cover each symbol's window range with two 2**power blocks, then push maxima down by halving.
    max_priority = np.zeros(len(words), np.int64)
    powers = np.frexp(np.maximum(last_window - first_window + 1, 0))[1] - 1
    for power in reversed(range(window.bit_length())):
        step = 1 << power
        indices = np.flatnonzero(powers == power)
        max_priority[step:] = np.maximum(max_priority[step:], max_priority[:-step])
        for positions in (first_window[indices], last_window[indices] - step + 1):
            np.maximum.at(max_priority, positions, priority[len(words) + indices])
    return symbols, np.maximum(max_priority, priority[: len(words)]) & 0xFFFFFFFF


class _Windows(NamedTuple):
    """A shard's word hashes, window starts, longest interior symbols, and each window's index into those symbols."""

    words: np.ndarray
    starts: np.ndarray
    symbols: Symbols
    symbol: np.ndarray


@dataclass(frozen=True)
class _DedupPasses:
    """Executor-side logic for each deduplication pass."""

    window: int
    census: Census
    checks: Route
    repeats: Route

    def windows(self, docs: pa.Table) -> _Windows:
        """Recompress a shard as a single sequence, which is safe because adjacent documents only act as context."""
        texts = Texts.of(docs["text"])
        words = texts.words()
        word_hashes = np.append(texts.word_names(words), np.uint64(0))
        starts = arrays.concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - self.window + 1, 0)
        )
        symbols, longest = find_longest_interior_symbols(word_hashes, self.window)
        run_starts, run_lengths = runs(run_start_mask(longest[starts]))
        used_indices, symbol_indices = np.unique(
            longest[starts[run_starts]], return_inverse=True
        )
        return _Windows(
            word_hashes,
            starts,
            symbols.take(used_indices),
            np.repeat(symbol_indices, run_lengths),
        )

    def send_checks(self, shard: int, docs: pa.Table, replies: np.ndarray) -> pa.Table:
        """Build check messages for windows around a shared symbol, keyed by that symbol and its context hash."""
        words, starts, symbols, symbol_indices = self.windows(docs)
        is_shared = (self.census.counts(symbols.name, replies) > 1)[symbol_indices]
        starts = starts[is_shared]
        symbols = symbols.take(symbol_indices[is_shared])
        hash_range = RangeHasher(words)
        context_hashes = hash_range(starts, symbols.start) * GOLDEN_GAMMA + hash_range(
            symbols.end, starts + self.window
        )
        receivers = mix64(symbols.name ^ context_hashes) % self.checks.receivers
        checks = self.checks.records(
            len(receivers),
            to=receivers,
            symbol=symbols.name,
            flanks=context_hashes,
            shard=shard,
            start=starts,
        )
        # Extra copies within the shard are already flagged, so route them by shard instead of by key to avoid skew.
        checks["to"][self._mark_repeats(checks)] = shard % self.checks.receivers
        return self.checks.pack(shard, checks)

    @staticmethod
    def _mark_repeats(checks: np.ndarray) -> np.ndarray:
        """Flag duplicate windows in place, and return the indices of all but one window in each duplicate group."""
        _, context_ids = np.unique(checks["flanks"], return_inverse=True)
        keys = context_ids << 32 | checks["symbol"]
        order = np.argsort(keys)
        equals_previous = ~run_start_mask(keys[order])
        checks["repeated"][order[equals_previous | np.roll(equals_previous, -1)]] = True
        return order[equals_previous]

    def judge(self, checks: np.ndarray) -> np.ndarray:
        """Return the duplicates among one task's windows, addressed to their source shards."""
        self._mark_repeats(checks)
        indices = np.flatnonzero(checks["repeated"])
        return self.repeats.records(
            len(indices), to=checks["shard"][indices], start=checks["start"][indices]
        )

    def cut_out(self, docs: pa.Table, duplicates: np.ndarray) -> dict:
        """Remove the words covered by duplicate windows from a shard's documents."""
        offsets = Texts.of(docs["text"]).words().offsets
        spans = arrays.merge_windows_into_spans(
            np.sort(duplicates["start"]).astype(np.int64), self.window, offsets
        )
        kept_slices = (
            arrays.slices_outside_spans(text.split(), doc_spans)
            for text, doc_spans in zip(docs["text"].to_pylist(), spans.to_pylist())
        )
        texts = [
            b" ".join(chain.from_iterable(slices)).decode(errors="replace")
            for slices in kept_slices
        ]
        return {"text": texts, "n_words": np.diff(offsets), "removed": spans}


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the input text,
    and every occurrence is removed, including the first. There are no false negatives; a false positive requires two
    different windows to reach the same task and collide on 96 hash bits.

    All input rows and columns are returned, with the text replaced by the remaining words joined by spaces. Two
    columns are added, overwriting any of the same name: ``n_words``, the word count before removal, and ``removed``,
    the removed word spans (end-exclusive).

    Null texts are treated as empty. Ids do not affect the result and may be null or duplicated; a duplicate row counts
    as another occurrence. Texts are never truncated. Empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    shards = Shards(docs, id_column, text_column, shard_bytes)
    fields = [
        ("symbol", "u4"),
        ("flanks", "u8"),
        ("shard", "u4"),
        ("start", "u4"),
        ("repeated", "?"),
    ]
    symbol_counter = Census.of(shards, shards_per_receiver=16)
    check_route = Route(fields, math.ceil(shards.count / 4))
    duplicate_route = Route([("start", "u4")], shards.count)
    passes = _DedupPasses(window, symbol_counter, check_route, duplicate_route)

    symbol_counts = symbol_counter.take(
        shards, lambda shard_docs: passes.windows(shard_docs).symbols.name
    )
    candidates = shards.map_with(
        symbol_counter.replies, symbol_counts, passes.send_checks, MESSAGE_SCHEMA
    )
    duplicates = check_route.answer(candidates, passes.judge, duplicate_route)
    return shards.rewrite(
        duplicate_route,
        duplicates,
        passes.cut_out,
        f"n_words bigint, removed {arrays.SPANS_DDL}",
    )
