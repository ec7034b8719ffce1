"""Tests for record routing and global key counts across shards."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, generate_text
from tests.support import rows
from tidystar.llm.arrays import Texts
from tidystar.llm.shards import MESSAGE_SCHEMA, Census, Route, Shards


@pytest.mark.parametrize("fan_out", [1024, 3])
def test_direct_and_relayed_routing_deliver_each_record_exactly_once(spark, fan_out):
    shards = Shards(documents(spark, ["x" * 10] * 200), "doc_id", "text", size=100)
    route = Route([("id", "i8"), ("pair", "u2", (2,))], receivers=23, fan_out=fan_out)

    def send(shard, docs):
        ids = docs["id"].to_numpy()
        messages = route.pack(
            shard,
            route.records(len(ids), to=ids % 23, id=ids, pair=np.outer(ids, [1, 2])),
        )
        if len(messages) > fan_out:
            raise ValueError("too many parcels")
        return messages

    def receive(key, messages):
        records = route.unpack(messages)
        return pa.table(
            {
                "id": records["id"],
                "at": [key[0].as_py()] * len(records),
                "twice": records["pair"][:, 1].tolist(),
            }
        )

    received_df = route.deliver(shards.map(send, MESSAGE_SCHEMA)).applyInArrow(
        receive, "id long, at long, twice long"
    )
    assert rows(received_df) == [
        (doc_id, doc_id % 23, 2 * doc_id) for doc_id in range(200)
    ]


def test_key_counts_are_aggregated_across_shards(spark):
    texts = [generate_text(seed, 30) for seed in range(40)]
    shards = Shards(documents(spark, texts), "doc_id", "text", size=1000)
    key_counter = Census.of(shards, shards_per_receiver=3)

    def get_word_keys(docs):
        shard_texts = Texts.of(docs["text"])
        return shard_texts.word_names(shard_texts.words())

    def get_word_counts(_, docs, replies):
        words = [
            word.decode() for text in docs["text"].to_pylist() for word in text.split()
        ]
        return pa.table(
            {"word": words, "count": key_counter.counts(get_word_keys(docs), replies)}
        )

    counts_df = shards.map_with(
        key_counter.replies,
        key_counter.take(shards, get_word_keys),
        get_word_counts,
        "word string, count long",
    )
    assert set(rows(counts_df)) == set(Counter(" ".join(texts).split()).items())
