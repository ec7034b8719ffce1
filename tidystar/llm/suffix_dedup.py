"""Exact substring deduplication: remove byte strings found in earlier documents using a distributed suffix array.

Suffixes are bucketed by the minimizer of their first ``length`` bytes, i.e. the smallest hash of a short substring
of that prefix. Suffixes with the same prefix always share a bucket and adjacent suffixes usually do, so a dozen or
more can be shuffled as a single text *segment*.

1. Count minimizers across the corpus to find buckets with only one segment, which need no sorting.
2. Shuffle the other segments to their buckets and run a deep-shallow sort: first on each segment's leading suffix,
   which resolves fully duplicated segments, and then on all suffixes of the remaining segments.
3. In each run of equal suffixes, report all but the earliest document's back to their shards for removal.

Each shard sorts and deduplicates its segments before the shuffle. Buckets that are still hot are split by the hash
of all ``length`` bytes.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tidystar.llm import arrays
from tidystar.llm.arrays import Texts, parent_indices, concat_ranges, runs
from tidystar.llm.shards import MESSAGE_SCHEMA, SHARD_BYTES, Census, Route, Shards
from tidystar.llm.suffix_sort import sort_suffixes

HOT_BUCKET_SEGMENTS = 10_000

# A segment's verdict is unresolved (_OPEN), duplicate (_REPEATED), or the start offset of an identical segment in
# the same document, whose result it inherits.
_OPEN, _REPEATED = -2, -1
_CACHE_BLOCK_BYTES = 1 << 15


class _SuffixRuns(NamedTuple):
    """Runs of adjacent suffixes with the same bucket key."""

    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray


def _hash_substrings(read_words, length: int) -> np.ndarray:
    """Hash substrings of ``length`` bytes. ``read_words(offset)`` returns eight bytes of each at that offset."""
    hashes = np.uint64(0)
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes = (
            hashes ^ read_words(offset) << 8 * max(8 - length, 0)
        ) * arrays.GOLDEN_GAMMA
        hashes ^= hashes >> 32
    return hashes


def _compute_minimizers(data: np.ndarray, length: int, num_ngrams: int) -> np.ndarray:
    """For each window of ``length`` bytes, return the minimum hash of its ``num_ngrams`` equal-length substrings."""
    words = arrays.sliding_uint64(data)
    keys = np.zeros(len(data), np.uint64)
    for start in range(0, len(data) - length + 1, _CACHE_BLOCK_BYTES):
        end = min(start + _CACHE_BLOCK_BYTES, len(data) - length + 1) + num_ngrams - 1
        minima = _hash_substrings(
            lambda offset: words[start + offset : end + offset], length - num_ngrams + 1
        )
        covered = 1
        while step := min(covered, num_ngrams - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        keys[start : start + len(minima)] = minima
    return keys


def _find_earliest_occurrences(
    doc_ids: np.ndarray, order: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """For each suffix, return the index of an equal suffix with the smallest document id."""
    starts, sizes = runs(is_run_start)
    ordered_ids = doc_ids[order]
    is_min_id = ordered_ids == np.repeat(
        np.minimum.reduceat(ordered_ids, starts), sizes
    )
    earliest = np.empty(len(order), np.int64)
    earliest[order] = np.repeat(
        np.minimum.reduceat(np.where(is_min_id, order, len(order)), starts), sizes
    )
    return earliest


@dataclass(frozen=True)
class _DedupPasses:
    """Executor-side logic for each deduplication pass."""

    length: int
    reach: int
    crowded: int
    census: Census
    segments: Route
    verdicts: Route

    def stretches(self, texts: Texts) -> _SuffixRuns:
        """Group adjacent suffixes with the same minimizer into runs of at most ``reach``.

        Suffixes with fewer than ``length`` bytes left in their document are skipped.
        """
        keys = _compute_minimizers(texts.data, self.length, self.reach)
        limits = np.maximum(texts.offsets[1:] - self.length + 1, texts.offsets[:-1])
        is_run_start = np.append(arrays.run_start_mask(keys), True)
        is_run_start[texts.offsets] = is_run_start[limits] = True
        starts, sizes = runs(is_run_start[:-1])
        in_bounds = starts < limits[np.searchsorted(texts.offsets, starts, "right") - 1]
        chunk_counts = -(-sizes // self.reach) * in_bounds
        run_ids = parent_indices(chunk_counts)
        offsets = concat_ranges(0, chunk_counts) * self.reach
        starts = starts[run_ids] + offsets
        return _SuffixRuns(
            starts,
            np.minimum(sizes[run_ids] - offsets, self.reach),
            arrays.mix64(keys[starts]),
        )

    def _cut(
        self, shard_id: int, texts: Texts, doc_ids: np.ndarray, suffix_runs: _SuffixRuns
    ) -> np.ndarray:
        """Build a segment record for each suffix run and resolve the duplicates among them."""
        (starts, sizes, keys), width = suffix_runs, self.length + self.reach - 1
        text = sliding_window_view(
            np.append(texts.data, np.zeros(width, np.uint8)), width
        )[starts]
        text *= np.arange(width) < (sizes + self.length - 1)[:, None]
        segments = self.segments.records(
            len(starts),
            to=(keys >> 32) % self.segments.receivers,
            key=keys,
            document=doc_ids[np.searchsorted(texts.offsets, starts, "right") - 1],
            shard=shard_id,
            start=starts,
            size=sizes,
            verdict=_OPEN,
            text=text,
        )
        self._settle_copies(segments)
        return segments

    @staticmethod
    def _settle_copies(segments: np.ndarray) -> None:
        """Set the verdict of each unresolved segment that duplicates one in the same or an earlier document."""
        rows = np.flatnonzero(segments["verdict"] == _OPEN)
        width = segments["text"].shape[1]
        buckets = segments["key"][rows].astype(np.int64) << 16 | segments["size"][rows]
        suffix_array = sort_suffixes(
            segments["text"].ravel(), rows * width, width, buckets
        )
        doc_ids = segments["document"]
        shard_ids = segments["shard"]
        earliest = rows[_find_earliest_occurrences(doc_ids[rows], *suffix_array)]
        is_local_duplicate = (shard_ids[rows] == shard_ids[earliest]) & (
            rows != earliest
        )
        segments["verdict"][rows[is_local_duplicate]] = segments["start"][
            earliest[is_local_duplicate]
        ]
        segments["verdict"][rows[doc_ids[rows] > doc_ids[earliest]]] = _REPEATED

    def send_segments(
        self, shard_id: int, docs: pa.Table, replies: np.ndarray
    ) -> pa.Table:
        """Serialize a shard's segments into messages, skipping single-segment buckets and splitting hot ones."""
        texts = Texts.of(docs["text"])
        doc_ids = docs["id"].fill_null(2**63 - 1).to_numpy()
        suffix_runs = self.stretches(texts)
        counts = self.census.counts(suffix_runs.keys, replies)
        segments = self._cut(
            shard_id,
            texts,
            doc_ids,
            _SuffixRuns(*(field[counts > 1] for field in suffix_runs)),
        )

        in_hot_bucket = (counts[counts > 1] >= self.crowded) & (
            segments["verdict"] == _OPEN
        )
        if in_hot_bucket.any():
            starts = concat_ranges(
                segments["start"][in_hot_bucket], segments["size"][in_hot_bucket]
            )
            words = arrays.sliding_uint64(texts.data)
            keys = arrays.mix64(
                _hash_substrings(lambda offset: words[starts + offset], self.length)
            )
            split_segments = self._cut(
                shard_id,
                texts,
                doc_ids,
                _SuffixRuns(starts, np.ones_like(starts), keys),
            )
            segments = np.concatenate(
                [segments.compress(~in_hot_bucket), split_segments]
            )

        # Resolved segments are only passed through, so clear their text and route them by shard instead of by bucket.
        is_resolved = segments["verdict"] != _OPEN
        segments["to"][is_resolved], segments["text"][is_resolved] = (
            shard_id % self.segments.receivers,
            0,
        )
        return self.segments.pack(shard_id, segments)

    def judge(self, segments: np.ndarray) -> np.ndarray:
        """Find duplicate suffixes in one task's buckets and return verdict records for their source shards."""
        self._settle_copies(segments)
        is_unresolved = segments["verdict"] == _OPEN
        resolved_rows = np.flatnonzero(~is_unresolved)
        rows = np.flatnonzero(is_unresolved)
        _, bucket_ids, bucket_sizes = np.unique(
            segments["key"][rows], return_inverse=True, return_counts=True
        )
        sizes = segments["size"][rows] * (bucket_sizes[bucket_ids] > 1)
        rows = np.repeat(rows, sizes)
        bucket_ids = np.repeat(bucket_ids, sizes)
        offsets = concat_ranges(0, sizes)

        text = segments["text"]
        doc_ids = segments["document"][rows]
        suffix_array = sort_suffixes(
            text.ravel(), rows * text.shape[1] + offsets, self.length, bucket_ids
        )
        is_duplicate = (
            doc_ids > doc_ids[_find_earliest_occurrences(doc_ids, *suffix_array)]
        )
        run_starts, sizes = runs(arrays.run_start_mask(is_duplicate) | (offsets == 0))
        run_starts, sizes = (
            run_starts[is_duplicate[run_starts]],
            sizes[is_duplicate[run_starts]],
        )

        output_rows = np.concatenate([rows[run_starts], resolved_rows])
        fields = {
            name: segments[name][output_rows] for name in ("start", "size", "verdict")
        }
        verdicts = self.verdicts.records(
            len(output_rows), to=segments["shard"][output_rows], **fields
        )
        matches = verdicts[: len(run_starts)]
        matches["start"], matches["size"], matches["verdict"] = (
            matches["start"] + offsets[run_starts],
            sizes,
            _REPEATED,
        )
        return verdicts

    def cut_out(self, docs: pa.Table, verdicts: np.ndarray) -> dict:
        """Remove the substrings marked as duplicates from a shard's documents and return the output columns."""
        texts = Texts.of(docs["text"])
        is_duplicate = np.zeros(len(texts.data), bool)
        matches, refs = (
            verdicts.compress((verdicts["verdict"] == _REPEATED) == flag)
            for flag in (True, False)
        )
        is_duplicate[concat_ranges(matches["start"], matches["size"])] = True
        targets = concat_ranges(refs["start"], refs["size"])
        sources = concat_ranges(refs["verdict"], refs["size"])
        # Propagate twice: a segment may reference one that was split into suffixes, which in turn reference others.
        for _ in range(2):
            is_duplicate[targets] = is_duplicate[sources]

        spans = arrays.merge_windows_into_spans(
            np.flatnonzero(is_duplicate), self.length, texts.offsets
        )
        kept_slices = [
            arrays.slices_outside_spans(*pair)
            for pair in zip(docs["text"].to_pylist(), spans.to_pylist())
        ]
        return {
            "text": [
                "".join(chunk.decode(errors="ignore") for chunk in chunks)
                for chunks in kept_slices
            ],
            "n_bytes": np.diff(texts.offsets),
            "removed": spans,
            "kept_bytes": [b"".join(chunks) for chunks in kept_slices],
        }


def remove_earlier_strings(
    docs: DataFrame,
    length: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    crowded: int = HOT_BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Substrings are compared byte by byte on the original input and never span documents. Every row is returned with
    three added columns, which replace any of the same name: ``n_bytes`` (the original size), ``removed`` (byte spans
    with exclusive ends) and ``kept_bytes``. The text is replaced by the decoded ``kept_bytes``, dropping any
    partially removed characters.

    Null text is treated as empty, and null ids sort last. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. Texts are never truncated. Empty input produces empty output.
    """
    if not 1 <= length <= 4096:
        raise ValueError("length must be between 1 and 4096")
    shards = Shards(docs, id_column, text_column, shard_bytes)
    num_ngrams = length - max(1, 2 * length // 5) + 1
    span_fields = [("start", "u4"), ("size", "u2"), ("verdict", "i4")]
    data_fields = [
        ("shard", "u4"),
        ("document", "i8"),
        ("key", "u4"),
        ("text", "u1", (length + num_ngrams - 1,)),
    ]
    key_counter = Census.of(shards, shards_per_receiver=8)
    segment_route = Route([*span_fields, *data_fields], math.ceil(shards.count / 2))
    verdict_route = Route(span_fields, shards.count)
    passes = _DedupPasses(
        length,
        num_ngrams,
        min(crowded, Census.MOST),
        key_counter,
        segment_route,
        verdict_route,
    )

    count_messages = key_counter.take(
        shards, lambda shard_docs: passes.stretches(Texts.of(shard_docs["text"])).keys
    )
    segment_messages = shards.map_with(
        key_counter.replies, count_messages, passes.send_segments, MESSAGE_SCHEMA
    )
    verdict_messages = segment_route.answer(
        segment_messages, passes.judge, verdict_route
    )
    added_schema = f"n_bytes bigint, removed {arrays.SPANS_DDL}, kept_bytes binary"
    return shards.rewrite(verdict_route, verdict_messages, passes.cut_out, added_schema)
