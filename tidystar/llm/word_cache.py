"""Tokenization cache that encodes each frequent word only once.

The GPT-2 family's split pattern never merges a space with a preceding non-whitespace character. A text can therefore
be split into words at those positions, and its token ids are the concatenation of the words' token ids.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidystar.llm.arrays import Texts, WordSpans, find_in_sorted

MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 32

# Lookup by byte value: true if it can be the second-to-last UTF-8 byte of a non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


def is_safe_split_point(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position holds a space preceded by a character that is definitely not whitespace."""
    prev_byte = data.take(positions - 1, mode="clip")
    second_prev_byte = data.take(positions - 2, mode="clip")
    return (
        (data[positions] == ord(" "))
        & (prev_byte > ord(" "))
        & ~_IS_UNICODE_SPACE_BYTE[second_prev_byte]
    )


class WordCache:
    """LFU cache of token ids by word, which calls ``encode_words`` on cache misses.

    ``encode_words`` must return each word's token ids as 32-bit integers packed into a ``large_binary`` value.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], size: int = MAX_CACHED_WORDS
    ):
        self._encode_words = encode_words
        self._size = size
        self._names = np.zeros(0, np.uint64)
        self._uses = np.zeros(0, np.int64)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def _ids_of(self, words: pa.Array, counts: np.ndarray) -> pa.Array:
        """Return token ids for distinct words and update the cache. Hash matches are checked for collisions."""
        texts = Texts.of(words)
        hashes = texts.word_names(
            WordSpans(texts.offsets[:-1], texts.offsets[1:], texts.offsets)
        )
        order = np.argsort(hashes)
        matched, cache_idx = find_in_sorted(self._names, hashes[order])
        is_equal = pc.equal(
            words.take(order[matched]), self._words.take(cache_idx)
        ).to_numpy(zero_copy_only=False)
        hits = order[matched[is_equal]]
        cache_idx = cache_idx[is_equal]
        misses = np.delete(order, matched[is_equal])

        source_idx = np.empty(len(words), np.int64)
        source_idx[hits], source_idx[misses] = cache_idx, len(self._names) + np.arange(
            len(misses)
        )
        all_words = pa.concat_arrays([self._words, words.take(misses)])
        all_ids = pa.concat_arrays([self._ids, self._encode_words(words.take(misses))])
        self._uses[cache_idx] += counts[hits]
        self._keep_most_used(
            np.append(self._names, hashes[misses]),
            np.append(self._uses, counts[misses]),
            all_words,
            all_ids,
        )
        return all_ids.take(source_idx)

    def _keep_most_used(
        self, hashes: np.ndarray, counts: np.ndarray, words: pa.Array, ids: pa.Array
    ) -> None:
        keep_idx = np.argsort(hashes, kind="stable")
        keep_idx = keep_idx[
            pc.binary_length(words).to_numpy()[keep_idx] <= _MAX_CACHED_WORD_BYTES
        ]
        if len(keep_idx) > self._size:
            keep_idx = keep_idx[
                np.sort(np.argpartition(counts[keep_idx], -self._size)[-self._size :])
            ]
        self._names, self._uses, self._words, self._ids = (
            hashes[keep_idx],
            counts[keep_idx],
            words.take(keep_idx),
            ids.take(keep_idx),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the texts' offsets into them."""
        data, offsets = Texts.of(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data == ord(" "))
        is_boundary[spaces], is_boundary[offsets] = (
            is_safe_split_point(data, spaces),
            True,
        )
        boundaries = np.flatnonzero(is_boundary)
        words = Texts(data, boundaries).to_arrow().dictionary_encode()
        ids = Texts.of(
            self._ids_of(words.dictionary, np.bincount(words.indices.to_numpy())).take(
                words.indices
            )
        )
        return (
            ids.data.view(np.int32),
            ids.offsets[np.searchsorted(boundaries, offsets)] // 4,
        )
