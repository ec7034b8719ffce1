"""Tests that sequence packing includes every token exactly once and needs little padding."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import LARGE_SCALE_CONF, rows
from tests.support import settings as session_settings
from tidystar.llm import inputs, queries
from tidystar.llm.packing import pack_documents, plan_packing, assemble_sequences


def encode_texts(texts, tokenizer_name="byte_bpe_50k.json") -> list[list[int]]:
    tokenizer = Tokenizer.from_file(inputs.get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def sequence_lengths(placements, capacity: int) -> list[int]:
    """Return sequence lengths, asserting that ``(sequence_id, offset, length)`` triples have no gaps or overlaps."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id] and 0 < length <= capacity - offset
        lengths[sequence_id] += length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def get_placements(histogram, capacity: int) -> list[tuple[int, int, int]]:
    plan = plan_packing(histogram, capacity)
    return sorted(
        (entry.first_sequence + i, entry.offset, entry.length)
        for entry in plan
        for i in range(entry.count)
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_plan_assigns_each_length_and_rank_exactly_once(histogram):
    ranks = [
        (entry.length, entry.first_rank + i)
        for entry in plan_packing(histogram, 32)
        for i in range(entry.count)
    ]
    assert sorted(ranks) == [
        (length, rank)
        for length in sorted(histogram)
        for rank in range(histogram[length])
    ]
    sequence_lengths(get_placements(histogram, 32), 32)


def test_plan_fills_shortest_pack_first():
    assert get_placements({7: 1, 6: 1, 3: 1, 2: 1}, 10) == [
        (0, 0, 7),
        (0, 7, 2),
        (1, 0, 6),
        (1, 6, 3),
    ]


def test_plan_size_is_bounded_for_large_counts():
    assert (
        len(
            list(
                plan_packing(
                    {length: 10**12 + length for length in range(1, 2049)}, 2048
                )
            )
        )
        < 20_000
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_reassembled_chunks_match_tokenizer_for_edge_case_texts(spark, name):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab    's1\n\t\x1c\x85    　é!", k=40)) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 30_000),
        *["same length"] * 150,
    ]
    with session_settings(spark, LARGE_SCALE_CONF):
        chunks = pack_documents(
            with_conflicting_columns(documents(spark, texts)),
            inputs.get_tokenizer_path(name),
            64,
        ).collect()
    token_ids_by_doc = defaultdict(list)
    for chunk in sorted(chunks):
        assert chunk.start == len(
            token_ids_by_doc[chunk.doc_id]
        ) and chunk.length == len(chunk.ids)
        token_ids_by_doc[chunk.doc_id] += chunk.ids
    assert list(token_ids_by_doc.values()) == encode_texts(texts, name)
    sequence_lengths(
        [(chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks], 64
    )


def test_handles_null_and_duplicate_ids_padding_and_empty_input(spark):
    def pack_null_documents(count: int):
        chunks_df = pack_documents(
            documents(spark, [None] * count, [None] * count),
            inputs.get_tokenizer_path("byte_bpe_50k.json"),
            8,
        )
        return rows(assemble_sequences(chunks_df, 8, pad_id=0))

    assert pack_null_documents(3) == [(0, 3, [0, 1, 2], [1, 1, 1, 0, 0, 0, 0, 0])]
    assert pack_null_documents(4) == [(0, 4, [0, 1, 2, 3], [1, 1, 1, 1])]
    assert pack_null_documents(0) == []


def test_query_packs_sample_data_losslessly_with_high_utilization(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    expected = dict(zip(texts, encode_texts(texts.values())))
    token_counts = Counter()
    chunks = rows(queries.packed_pieces(spark, sample_dir))
    for doc_id, start, length, checksum, doc_tokens, *_ in chunks:
        assert (start, doc_tokens) == (token_counts[doc_id], len(expected[doc_id]))
        assert checksum == zlib.crc32(
            struct.pack(f"<{length}I", *expected[doc_id][start : start + length])
        )
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = sequence_lengths(
        [
            (sequence_id, offset, length)
            for _, _, length, _, _, sequence_id, offset in chunks
        ],
        2048,
    )
    assert sum(lengths) > 0.98 * 2048 * len(lengths)
