"""Tests that interior symbols are context-independent and window deduplication matches a brute-force reference."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    generate_corpus_with_duplicates,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import rows
from tidystar.llm import queries
from tidystar.llm.arrays import mix64
from tidystar.llm.recompression import (
    find_longest_interior_symbols,
    remove_repeated_windows,
)


def brute_force(texts: dict[int, str | None], window: int) -> list[tuple]:
    """Return the id, original word count and deduplicated text of each document."""
    words_by_id = {
        doc_id: (text or "").encode().split() for doc_id, text in sorted(texts.items())
    }
    ngrams_by_id = {
        doc_id: [
            b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]
        for doc_id, words in words_by_id.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_id.values() for ngram in ngrams)
    result = []
    for doc_id, words in words_by_id.items():
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams_by_id[doc_id])
            if counts[ngram] > 1
            for offset in range(window)
        }
        result.append(
            (
                doc_id,
                len(words),
                b" ".join(
                    word for i, word in enumerate(words) if i not in removed_positions
                ).decode(),
            )
        )
    return result


@settings(deadline=None, max_examples=300)
@given(
    passage=st.lists(st.integers(1, 4), min_size=1, max_size=60),
    gaps=st.lists(st.lists(st.integers(1, 4), max_size=9), min_size=2, max_size=6),
    window=st.integers(1, 40),
)
def test_identical_windows_have_same_symbol_and_offset(passage, gaps, window):
    words = [word for gap in gaps for word in (*gap, *passage)]
    symbols, longest_indices = find_longest_interior_symbols(
        mix64(np.array(words, np.uint64)), window
    )
    symbol_by_window = {}
    for i in range(len(words) - window + 1):
        symbol_id, start, end, *_ = symbols.take(longest_indices[i])
        assert i <= start < end <= i + window
        assert symbol_by_window.setdefault(
            tuple(words[i : i + window]), (symbol_id, start - i)
        ) == (symbol_id, start - i)


def test_windows_map_to_a_small_set_of_long_symbols():
    symbols, longest_indices = find_longest_interior_symbols(
        mix64(np.arange(1, 20_001, dtype=np.uint64)), 35
    )
    assert len(set(longest_indices)) < 20_000 / 7
    assert (symbols.end - symbols.start)[longest_indices].mean() > 7


@pytest.mark.parametrize(
    "window, shard_bytes", [(35, 1 << 20), (35, 1500), (6, 4000), (1, 4000)]
)
def test_window_deduplication_matches_brute_force(spark, window, shard_bytes):
    texts = generate_corpus_with_duplicates(window + shard_bytes)
    result_df = remove_repeated_windows(
        documents(spark, texts), window, shard_bytes=shard_bytes
    )
    assert rows(result_df, "doc_id", "n_words", "text") == brute_force(
        dict(enumerate(texts)), window
    )


def test_duplicates_require_35_words_and_may_overlap(spark):
    short_text = generate_text(1, 34)
    long_text = generate_text(2, 35)
    texts = [
        f"a {short_text} b",
        f"c {short_text} d",
        f"e {long_text} f",
        long_text.replace(" ", "\r\n"),
        "x " * 35,
        "y " * 36,
    ]
    assert rows(
        remove_repeated_windows(documents(spark, texts)), "doc_id", "removed"
    ) == list(enumerate([[], [], [(1, 36)], [(0, 35)], [], [(0, 36)]]))


def test_handles_very_long_texts_and_words(spark):
    long_text = generate_text(3, 100_000)
    texts = [
        f"{long_text} {long_text[5000:6000]}",
        long_text[-3000:],
        "z" * 1_000_000,
        "la " * 200_000,
    ]
    result_df = remove_repeated_windows(documents(spark, texts), shard_bytes=200_000)
    assert rows(result_df, "doc_id", "n_words", "text") == brute_force(
        dict(enumerate(texts)), 35
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    duplicate_text = generate_text(4, 40)
    unique_text = generate_text(5, 40)
    result_df = remove_repeated_windows(
        with_conflicting_columns(
            documents(
                spark, [unique_text, duplicate_text, duplicate_text], [None, 1, 1]
            ),
            "n_words",
        )
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_words",
        "removed",
    ]
    assert rows(result_df) == [
        (None, unique_text, *CONFLICTING_COLUMNS, 40, []),
        *[(1, "", *CONFLICTING_COLUMNS, 40, [(0, 40)])] * 2,
    ]


def test_handles_empty_input_and_all_null_texts(spark):
    assert rows(remove_repeated_windows(documents(spark, []))) == []
    assert rows(remove_repeated_windows(documents(spark, [None]))) == [(0, "", 0, [])]


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    assert rows(queries.repeated_word_windows(spark, sample_dir)) == [
        (
            doc_id,
            num_words,
            num_words - len(deduplicated_text.encode().split()),
            hashlib.sha256(deduplicated_text.encode()).hexdigest(),
        )
        for doc_id, num_words, deduplicated_text in brute_force(
            load_sample_texts(sample_dir), 35
        )
    ]
