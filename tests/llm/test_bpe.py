"""Tests for the backtracking BPE encoder: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import rows
from tidystar.llm import bpe, inputs, queries
from tidystar.llm.word_cache import WordCache


def build_reference_encoder(vocabulary: bpe.Vocabulary):
    ranks = vocabulary.tokens()
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(inputs.get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@settings(deadline=None, max_examples=200)
@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    texts=st.lists(st.text("ab", max_size=40)),
)
def test_encoder_matches_tiktoken_for_arbitrary_ranks(tokens, texts):
    tokens = [*(bytes([value]) for value in range(256)), *map(str.encode, tokens)]
    synthetic_vocab = bpe.Vocabulary(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    assert bpe.Encoder(synthetic_vocab).encode(
        pa.array(texts, pa.string())
    ).to_pylist() == list(map(build_reference_encoder(synthetic_vocab), texts))


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab 'st1٣\n\r\t\x1c\x85  　é中🙂-=́", k=60))
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 150_000),
        "=" * 20_001,
        "".join(rng.choices("aeinrst", k=20_000)),
        " " * 999,
    ]
    result_df = bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary)
    reference_encode = build_reference_encoder(vocabulary)
    assert rows(result_df) == [
        (doc_id, text, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_compatibility_checks_are_linear_in_word_length(vocabulary):
    encoder = bpe.Encoder(vocabulary)
    encoder.encode(pa.array(["".join(random.Random(1).choices("aeinrst", k=100_000))]))
    cache_stats = encoder._compatible.cache_info()
    assert cache_stats.hits + cache_stats.misses < 2 * 100_000


def test_supports_custom_split_pattern(vocabulary):
    line_vocab = bpe.Vocabulary(vocabulary.ranks, r"[^\n]+|\n")
    text = f"{generate_text(2, 300)}\n of  the"
    assert bpe.Encoder(line_vocab).encode(pa.array([text, ""])).to_pylist() == [
        build_reference_encoder(line_vocab)(text),
        [],
    ]


def test_word_cache_evicts_rare_words_without_changing_results():
    cache_misses = []

    def encode_code_points(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [word.encode("utf-32-le") for word in words.to_pylist()], pa.large_binary()
        )

    cache = WordCache(encode_code_points, size=10)
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert list(cache.encode(pa.array([text]))[0]) == list(map(ord, text))
    assert cache_misses.count(" the") == 1


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    ids_df = spark.createDataFrame(
        enumerate([None, [], [0, None], [-1], [10**6], [0]]), "n int, ids array<int>"
    )
    assert rows(bpe.decode(ids_df, vocabulary), "n", "decoded") == list(
        enumerate([None, b"", None, None, None, b"!"])
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, vocabulary):
    docs = with_conflicting_columns(documents(spark, ["!", "!"], [None, None]), "ids")
    assert (
        rows(bpe.encode(docs, vocabulary))
        == [(None, "!", *CONFLICTING_COLUMNS, [0])] * 2
    )
    assert (
        rows(bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary)) == []
    )


def test_query_matches_tiktoken_on_sample_data(spark, sample_dir, vocabulary):
    reference_encode = build_reference_encoder(vocabulary)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    encoded = [
        (doc_id, text, reference_encode(text))
        for doc_id, text in sorted(load_sample_texts(sample_dir).items())
    ]
    assert rows(queries.bpe_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            digest(struct.pack(f"<{len(ids)}I", *ids)),
            digest(text.encode()),
        )
        for doc_id, text, ids in encoded
    ]
