"""Test spot signatures against a Python reference implementation, and the pruned search against an all-pairs search."""

import hashlib

import pytest
import regex
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows
from tidystar.llm import queries, spot_signatures
from tidystar.llm.spot_signatures import (
    COMMON_WORDS,
    SpotSignatureConfig,
    pair_with_next_document,
    find_originals,
    jaccard_similarity,
)


def signatures(text: str | None, distance: int = 1, chain_length: int = 2) -> set:
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    stopwords = set(COMMON_WORDS)
    content_words = [word for word in words if word not in stopwords]
    anchors = [(word, pos) for pos, word in enumerate(words) if word in stopwords]
    starts = [("", 0), *((word, pos - i) for i, (word, pos) in enumerate(anchors))]
    starts = starts if anchors else [("", pos) for pos in range(len(words))]
    boundaries = [-1, *(pos for _, pos in anchors), len(words)]
    for i, (left, right) in enumerate(zip(boundaries, boundaries[1:])):
        if right - left > SpotSignatureConfig().stretch:
            starts += [("", pos - i) for pos in range(left + 1, right)]
    chains = {
        (
            word,
            *content_words[
                pos + distance - 1 : pos + distance * chain_length : distance
            ],
        )
        for word, pos in starts
    }
    return chains or {text or ""}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def test_chains_skip_stopwords_and_ignore_unanchored_text(spark):
    article = "At a rally to kick off the campaign, crowds cheered"
    assert {
        ("at", "rally", "kick"),
        ("a", "rally", "kick"),
        ("the", "campaign", "crowds"),
    } <= signatures(article)
    original, with_boilerplate, unrelated = (
        SpotSignatureConfig().signatures(lit(text))
        for text in (article, f"{article.upper()} | Home", "the end")
    )
    assert spark.range(1).select(
        jaccard_similarity(original, with_boilerplate),
        jaccard_similarity(original, unrelated),
    ).first() == (1, 0)


def test_signatures_cover_entire_list_with_single_anchor(spark):
    items, other_items = (
        [f"{prefix}{i}" for i in range(200)] for prefix in ("item", "other")
    )
    original = [*items[:100], "the", *items[100:]]
    near_duplicate = [*items[:100], "the", "changed", *items[101:]]
    unrelated = [
        *items[:2],
        *other_items[2:100],
        "the",
        *items[100:102],
        *other_items[102:],
    ]
    docs = documents(spark, map(" ".join, [original, near_duplicate, unrelated]))
    assert rows(find_originals(docs)) == [(0, 0), (1, 0), (2, 2)]


def test_custom_chain_config_and_length_pruning(spark):
    texts = generate_text(1, 300), generate_text(1, 150)
    full, half = (
        SpotSignatureConfig(distance=2, chain=3).signatures(lit(text)) for text in texts
    )
    expected = jaccard(*(signatures(text, 2, 3) for text in texts))
    assert spark.range(1).select(
        jaccard_similarity(full, half), jaccard_similarity(full, half, 0.8)
    ).first() == (expected, 0)


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [7],
        [None, 3, 3, 3, -(2**63), 2**63 - 1, 2**63 - 2],
        [i**3 for i in range(-200, 400)],
    ],
)
def test_pairs_each_row_with_next_lower_id_and_wraps_around(spark, ids):
    pairs = sorted(
        ((doc_id, f"text {i}") for i, doc_id in enumerate(ids)),
        key=lambda pair: (pair[0] is not None, pair),
    )
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in pairs], [doc_id for doc_id, _ in pairs])
    )
    expected = [
        (doc_id, text, pairs[i - 1][1]) for i, (doc_id, text) in enumerate(pairs)
    ]
    assert (
        rows(pair_with_next_document(docs), "doc_id", "text", "next_text") == expected
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_find_originals_returns_earliest_similar_document(spark, threshold):
    base_text = generate_text(0, 200)
    texts = [edited(base_text, seed, 30 - seed % 30) for seed in range(60)] + [
        generate_text(1, word_count) for word_count in range(40, 200, 9)
    ]
    texts += [*texts[:5], *EDGE_CASE_TEXTS, generate_text(2, 50_000)]
    signature_sets = [signatures(text) for text in texts]
    docs = with_conflicting_columns(
        documents(spark, [*texts, texts[0], base_text], [*range(len(texts)), 0, None])
    )
    assert rows(find_originals(docs, threshold)) == [
        (
            doc_id,
            next(
                candidate_id
                for candidate_id, candidate in enumerate(signature_sets)
                if jaccard(current, candidate) >= threshold
            ),
        )
        for doc_id, current in enumerate(signature_sets)
    ]


def test_index_excludes_texts_with_too_many_unique_signatures(spark, monkeypatch):
    def index_spy(sets, threshold):
        indexed_ids.extend(rows(sets, "id"))
        return original_index(sets, threshold)

    original_index = spot_signatures._index
    indexed_ids = []
    monkeypatch.setattr(spot_signatures, "_index", index_spy)
    texts_at_threshold = ["oak elm ash fir yew", "elm ash fir yew"]
    unrelated = [f"own{i} other{i} ash fir yew" for i in range(40)]
    result = find_originals(documents(spark, texts_at_threshold + unrelated))
    assert rows(result) == [
        (0, 0),
        (1, 0),
        *((doc_id, doc_id) for doc_id in range(2, 42)),
    ]
    assert indexed_ids == [(0,), (1,)]


def test_find_originals_handles_empty_input(spark):
    assert rows(find_originals(documents(spark, []))) == []


def test_query_handles_sample_and_edge_cases_without_python_udfs(
    spark, sample_dir, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "?!",
        generate_text(3, 100_000),
        *load_sample_texts(sample_dir).values(),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.fingerprint_likeness(spark, str(tmp_path))
    fingerprints = {}
    assert not regex.search(
        "Python|Arrow|Pandas|SinglePartition", get_physical_plan(result)
    )
    actual = sorted(result.collect())
    assert len(actual) == len(texts)
    for row in actual:
        text = texts[row.doc_id] or ""
        next_text = texts[row.doc_id - 1] or ""
        edited_text = text[: len(text) - len(text) // 3] + next_text[: len(text) // 3]
        assert (row.n_chars, row.edited_sha256) == (
            len(text),
            hashlib.sha256(edited_text.encode()).hexdigest(),
        )
        assert row.near_edited == jaccard(signatures(text), signatures(edited_text))
        assert row.near_next == jaccard(signatures(text), signatures(next_text))
        assert fingerprints.setdefault(text, row.fingerprint) == row.fingerprint
        assert (
            fingerprints.setdefault(edited_text, row.edited_fingerprint)
            == row.edited_fingerprint
        )
