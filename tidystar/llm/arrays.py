"""Vectorized NumPy and Arrow helpers for processing texts within a single task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))

# Byte lookup table: true for everything except space, tab, line feed, vertical tab, form feed and carriage return.
IS_NON_WHITESPACE = np.array([not bytes([value]).isspace() for value in range(256)])

SPANS_DDL = "array<struct<start: bigint, end: bigint>>"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def find_in_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_keys``, and their positions in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, values)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    match_indices = in_bounds[sorted_keys[positions[in_bounds]] == values[in_bounds]]
    return match_indices, positions[match_indices]


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight-byte window at each offset of ``data`` as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class WordSpans(NamedTuple):
    """Byte ranges of words. ``offsets`` holds each text's first word index, followed by the total word count."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """A batch of texts in a contiguous byte buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.LargeStringArray:
        """Return the texts as a zero-copy Arrow string array."""
        num_texts = len(self.offsets) - 1
        return pa.LargeStringArray.from_buffers(
            num_texts, pa.py_buffer(self.offsets), pa.py_buffer(self.data)
        )

    def words(self, is_word_byte: np.ndarray = IS_NON_WHITESPACE) -> WordSpans:
        """Split each text into words: maximal runs of bytes flagged in the ``is_word_byte`` lookup table."""
        in_word = is_word_byte.take(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return WordSpans(
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def word_names(self, words: WordSpans) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on its bytes."""
        word_lengths = words.ends - words.starts
        chunk_counts = (word_lengths + 7) >> 3
        chunk_offsets = concat_ranges(0, chunk_counts) << 3
        excess_bytes = np.maximum(
            chunk_offsets + 8 - np.repeat(word_lengths, chunk_counts), 0
        ).view(np.uint64)
        chunks = sliding_uint64(self.data)[
            np.repeat(words.starts, chunk_counts) + chunk_offsets
        ] << (excess_bytes << 3)
        chunks = mix64(
            chunks + (chunk_offsets.view(np.uint64) + excess_bytes + 1) * GOLDEN_GAMMA
        )
        return np.add.reduceat(chunks, counts_to_offsets(chunk_counts)[:-1])


class RangeHasher:
    """Compute a 64-bit polynomial hash of any range of a hash sequence in O(1). Equal subsequences hash equally."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._scales = np.cumprod(np.full(len(hashes) + 1, _GOLDEN_GAMMA_INVERSE))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._scales[starts])


def merge_windows_into_spans(
    starts: np.ndarray, window_length: int, offsets: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent windows into maximal spans for each text. ``starts`` must be sorted."""
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    run_starts, run_lengths = runs(
        run_start_mask(text_indices) | (np.diff(starts, prepend=0) > window_length)
    )
    base_offsets = offsets[text_indices[run_starts]]
    bounds = [
        starts[run_starts] - base_offsets,
        starts[run_starts + run_lengths - 1] + window_length - base_offsets,
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return list_array(
        np.searchsorted(text_indices[run_starts], np.arange(len(offsets))), spans
    )


def slices_outside_spans(items: bytes | list, spans: list[dict]) -> list:
    """Return the slices of ``items`` before, between and after the spans."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(items)]
    return [items[start:end] for start, end in zip(starts, ends)]
