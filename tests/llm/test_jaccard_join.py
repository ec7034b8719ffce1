"""Tests comparing LSH forest similarity classes and link counts with a brute-force pairwise reference."""

import hashlib
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import LARGE_SCALE_CONF, rows, settings
from tidystar.llm import queries
from tidystar.llm.jaccard_join import (
    DEPTH,
    LSHForestConfig,
    drop_near_duplicates,
    find_similarity_classes,
)


def brute_force(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    words_by_id = {
        doc_id: (text or "").encode().split() for doc_id, text in sorted(texts.items())
    }
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_id.items()
        if words
    }
    classes = {doc_id: {doc_id} for doc_id in words_by_id}
    link_counts = dict.fromkeys(words_by_id, 0)
    for a, b in combinations(shingles, 2):
        sizes = len(shingles[a]), len(shingles[b])
        intersection_size = (
            len(shingles[a] & shingles[b])
            if min(sizes) / max(sizes) >= threshold
            else 0
        )
        if intersection_size / (sum(sizes) - intersection_size) >= threshold:
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if classes[a] is not classes[b]:
                classes.update(
                    dict.fromkeys(classes[a] | classes[b], classes[a] | classes[b])
                )
    return [
        (doc_id, min(classes[doc_id]), link_counts[doc_id]) for doc_id in words_by_id
    ]


def test_large_cluster_transitive_chain_and_edge_cases_match_brute_force(spark):
    base_text = generate_text(0, 140)
    chain = [generate_text(1, 100)]
    for seed in range(12):
        chain.append(edited(chain[-1], seed, 2))
    cluster = [edited(base_text, seed, 1 + seed % 3) for seed in range(150)]
    texts = [
        *chain,
        *cluster,
        *cluster[:20],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a  b",
        "a b",
        *(generate_text(n, 50) for n in range(2, 40)),
    ]
    with settings(spark, LARGE_SCALE_CONF):
        result_df = find_similarity_classes(documents(spark, texts), block_texts=16)
    assert rows(result_df) == brute_force(dict(enumerate(texts)))


def test_shorter_prefixes_find_low_similarity_pairs(spark):
    config = LSHForestConfig(threshold=0.5, target_recall=0.9999)
    texts = [
        text
        for seed in range(60)
        for text in (
            generate_text(seed, 100),
            edited(generate_text(seed, 100), seed, 6),
        )
    ]
    assert config.chance(0.55, DEPTH) < 0.5
    assert rows(
        find_similarity_classes(documents(spark, texts), config)
    ) == brute_force(dict(enumerate(texts)), 0.5)


def test_search_stops_earlier_for_high_similarity_pairs():
    config = LSHForestConfig()
    assert config.depth_needed([(0.95, 10**6)], DEPTH) == DEPTH
    assert config.depth_needed([(0.83, 10**6)], DEPTH) == DEPTH - 1
    assert (
        config.depth_needed([(0.8, 10**6)], DEPTH)
        == config.depth_needed([(0.95, 3)], DEPTH)
        == DEPTH - 2
    )
    with pytest.raises(ValueError, match="more trees"):
        LSHForestConfig(threshold=0.1, trees=2)


def test_large_cluster_does_not_stop_search_for_unrelated_pair(spark):
    pair = [" ".join(f"w1621x{i}" for i in range(num_words)) for num_words in (8, 9)]
    left_paths, right_paths = (
        LSHForestConfig().sketch(pa.array(pair)).field("paths").to_pylist()
    )
    assert set(left_paths).isdisjoint(right_paths)
    texts = [*pair, *(f"{generate_text(0, 100)} end{i}" for i in range(400))]
    assert rows(find_similarity_classes(documents(spark, texts))) == brute_force(
        dict(enumerate(texts))
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = generate_text(7, 60_000)
    texts = [
        "a b c d e f g h",
        "a b c d e f g h i",
        "b c d e f g h",
        long_text,
        edited(long_text, 1, 50),
        long_text + generate_text(8, 20_000),
    ]
    expected = [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 1), (4, 3, 1), (5, 5, 0)]
    assert rows(find_similarity_classes(documents(spark, texts))) == expected


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    text, other_text = sorted(
        [generate_text(1, 100), generate_text(2, 100)],
        key=lambda value: hashlib.sha256(value.encode()).digest(),
    )
    docs = documents(
        spark,
        [text, text, text, other_text, edited(text, 1, 1), None],
        [None, -3, -3, -3, 2**62, 9],
    )
    deduplicated_rows = rows(
        drop_near_duplicates(with_conflicting_columns(docs, "class_id"))
    )
    assert deduplicated_rows == [
        (*pair, *CONFLICTING_COLUMNS, "class_id")
        for pair in [(None, text), (-3, text), (9, None)]
    ]


def test_handles_empty_input(spark):
    assert rows(find_similarity_classes(documents(spark, []))) == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    assert rows(queries.near_duplicate_classes(spark, sample_dir)) == brute_force(
        load_sample_texts(sample_dir)
    )
