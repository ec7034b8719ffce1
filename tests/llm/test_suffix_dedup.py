"""Test deep-shallow suffix sorting against ``sorted``, and substring deduplication against a brute-force reference."""

import hashlib
from itertools import groupby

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
from tests.support import get_physical_plan, rows
from tidystar.llm import queries
from tidystar.llm.suffix_dedup import remove_earlier_strings
from tidystar.llm.suffix_sort import sort_suffixes


def brute_force(texts: dict[int, str | None], length: int) -> list[tuple]:
    """Return the expected ID, byte count, removed spans and retained bytes for each document."""
    seen, result = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings, removed_mask = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ], [False] * len(data)
        for offset, substring in enumerate(substrings):
            if substring in seen:
                removed_mask[offset : offset + length] = [True] * length
        seen.update(substrings)
        spans = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removed_mask.__getitem__
            )
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(data),
                [(offsets[0], offsets[-1] + 1) for offsets in spans],
                kept_bytes,
            )
        )
    return result


@settings(deadline=None, max_examples=200)
@given(
    parts=st.lists(
        st.sampled_from(
            [b"a", b"\x00", b"\xff", b"ab" * 9, b"a" * 21, b"the same long phrase"]
        ),
        max_size=30,
    ),
    length=st.integers(1, 70),
    buckets=st.integers(1, 3),
)
def test_sorts_suffixes_and_marks_ties(parts, length, buckets):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - length + 1, 0))
    order, is_first = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, length, starts % buckets
    )
    sort_keys = [(start % buckets, data[start : start + length]) for start in order]
    assert sorted(order) == list(starts) and sort_keys == sorted(sort_keys)
    assert list(is_first) == [
        current != previous for previous, current in zip([None, *sort_keys], sort_keys)
    ]


@pytest.mark.parametrize(
    "length, options",
    [
        (50, {}),
        (50, {"shard_bytes": 2000}),
        (50, {"shard_bytes": 6000, "crowded": 4}),
        (7, {"crowded": 50}),
        (1, {}),
    ],
)
def test_removes_exactly_the_substrings_seen_in_earlier_documents(
    spark, length, options
):
    texts = generate_corpus_with_duplicates(length + len(options))
    result = remove_earlier_strings(documents(spark, texts), length, **options)
    assert rows(result, "doc_id", "n_bytes", "removed", "kept_bytes") == brute_force(
        dict(enumerate(texts)), length
    )


def test_matches_require_50_bytes_and_do_not_span_documents(spark):
    line = "".join(map(chr, range(48, 98)))
    texts = [line[:25], line[25:], line + line, f"#{line[:49]}#", f"!{line}!"]
    assert [
        text
        for _, text in rows(
            remove_earlier_strings(documents(spark, texts)), "doc_id", "text"
        )
    ] == [
        *texts[:4],
        "!!",
    ]


def test_partial_utf8_character_is_kept_in_bytes_but_dropped_from_text(spark):
    result = remove_earlier_strings(documents(spark, ["abcé", "abcè!"]), length=4)
    assert rows(result.filter("doc_id = 1"), "text", "kept_bytes") == [("!", b"\xa8!")]


def test_very_long_and_periodic_texts(spark):
    long_text = generate_text(1, 60_000)
    texts = [
        long_text,
        "a" * 500_000,
        f"start {long_text[1000:-1000]} end",
        "b" + "a" * 400_000,
    ]
    result = remove_earlier_strings(documents(spark, texts), shard_bytes=100_000)
    assert rows(result, "doc_id", "n_bytes", "removed", "kept_bytes") == brute_force(
        dict(enumerate(texts)), 50
    )


def test_null_and_duplicate_ids_and_conflicting_columns(spark):
    text = generate_text(2, 30)
    docs = with_conflicting_columns(
        documents(spark, [text] * 4, [None, -5, -5, 2**62]), "Removed"
    )
    result = remove_earlier_strings(docs)
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_bytes",
        "removed",
        "kept_bytes",
    ]
    expected = [(None, ""), (-5, text), (-5, text), (2**62, "")]
    assert [row[:-3] for row in rows(result)] == [
        (*pair, *CONFLICTING_COLUMNS) for pair in expected
    ]


def test_empty_input_and_null_text(spark):
    assert rows(remove_earlier_strings(documents(spark, []))) == []
    assert rows(remove_earlier_strings(documents(spark, [None]))) == [
        (0, "", 0, [], b"")
    ]


def test_query_matches_reference_and_scans_sample_once(spark, sample_dir):
    result = queries.earlier_byte_strings(spark, sample_dir)
    assert rows(result) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force(
            load_sample_texts(sample_dir), 50
        )
    ]
    assert get_physical_plan(result).split("Initial Plan")[0].count("FileScan") == 1
