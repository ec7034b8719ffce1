"""Test the toxicity classifier on held-out data. The insults are made up for these tests."""

import math
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import rows, values
from tidystar.llm import inputs, queries, toxicity

INSULTS = ("grimwad", "snörk", "blatherskite")


def create_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(seed, 30)} {INSULTS[seed % 3] * (seed % 4 == 0)} {generate_text(-seed, 9)}"
        for seed in range(1, 401)
    ]
    docs = documents(
        spark, [*texts, texts[0], None, "no id"], [*range(1, 401), 1, 401, None]
    )
    labels = [
        *((seed, int(seed % 4 == 0)) for seed in range(1, 402)),
        (4, 0),
        (5, None),
        (None, 1),
        (999, 1),
    ]
    return toxicity.train(
        with_conflicting_columns(docs, "label"),
        with_conflicting_columns(create_labels_df(spark, labels)),
    )


def test_classifies_unseen_texts_regardless_of_case_or_length(spark, model):
    long_text = generate_text(900, 200_000)
    toxic = [
        "GRIMWAD!!",
        f"{generate_text(901, 50)} Snörk.",
        "such blatherskites",
        f"{long_text} grimwad",
    ]
    clean = [
        long_text,
        *(generate_text(seed, 60) for seed in range(902, 950)),
        *EDGE_CASE_TEXTS,
    ]
    scored = toxicity.classify(documents(spark, toxic + clean), model)
    assert values(scored.filter("predicted = 1"), "doc_id") == list(range(len(toxic)))
    assert all(0 <= score <= 1 for score in values(scored, "score"))


def test_log_count_ratios_match_naive_bayes(spark):
    suffixes = [first + second for first in "!?.,;:-" for second in "!?.,;:-"]
    docs = documents(
        spark,
        [word + suffix for word, suffix in zip(["x"] * 30 + ["y"] * 10, suffixes)],
    )
    trained_model = toxicity.train(
        docs,
        create_labels_df(spark, ((doc_id, int(doc_id >= 30)) for doc_id in range(40))),
    )
    assert sorted(trained_model.ratios) == pytest.approx(
        [math.log((1 / 31) / (31 / 91)), math.log((11 / 31) / (1 / 91))]
    )


def test_duplicate_texts_count_once_with_majority_label(spark):
    docs = documents(spark, ["x"] * 30 + ["y"] * 10)
    trained_model = toxicity.train(
        docs,
        create_labels_df(spark, ((doc_id, int(doc_id >= 29)) for doc_id in range(40))),
    )
    assert sorted(trained_model.ratios) == pytest.approx([math.log(1 / 2), math.log(2)])


def test_long_passage_shared_by_toxic_texts_does_not_displace_insult_features(spark):
    passage = " ".join(f"{zlib.crc32(str(i).encode()):08x}" for i in range(400))
    toxic = [f"{passage} {generate_text(seed, 3)}" for seed in range(40)] + [
        f"{generate_text(n, 20)} grimwad" for n in range(40, 60)
    ]
    texts = toxic + [generate_text(seed, 300) for seed in range(100, 400)]
    labels = create_labels_df(
        spark, ((doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts)))
    )
    trained_model = toxicity.train(documents(spark, texts), labels)
    unseen_docs = documents(
        spark, [f"{generate_text(900, 20)} grimwad", generate_text(901, 20)]
    )
    assert rows(
        toxicity.classify(unseen_docs, trained_model), "doc_id", "predicted"
    ) == [(0, 1), (1, 0)]
    assert len(trained_model.names) > 10_000


def test_distributed_fit_matches_local_fit(spark, monkeypatch):
    docs = documents(
        spark, [word + "!" * count for word in ("x", "y") for count in range(4)]
    )
    labels = create_labels_df(
        spark, ((doc_id, int(doc_id >= 4)) for doc_id in range(7))
    )
    local_model = toxicity.train(docs, labels)
    monkeypatch.setattr(toxicity, "LOCAL_FIT_GRAMS", 0)
    distributed_model = toxicity.train(docs, labels)
    assert len(local_model.weights) == 2 and [
        *distributed_model.weights,
        distributed_model.bias,
    ] == pytest.approx([*local_model.weights, local_model.bias])


def test_preserves_extra_columns_and_scores_duplicate_rows_equally(spark, model):
    docs = with_conflicting_columns(
        documents(spark, ["fine", "fine", "snörk"], [None, None, 3]), "score"
    )
    scored = toxicity.classify(docs, model)
    assert (
        scored.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "score", "predicted"]
        and scored.distinct().count() == 2
    )
    assert (
        rows(toxicity.drop_toxic(docs, model))
        == [(None, "fine", *CONFLICTING_COLUMNS, "score")] * 2
    )
    assert rows(toxicity.classify(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs = documents(spark, ["some words", "", "other words"])
    trained_model = toxicity.train(docs, create_labels_df(spark, labels))
    assert (
        values(toxicity.classify(docs, trained_model), "predicted") == [predicted] * 3
    )


def test_held_out_precision_and_recall_on_sample(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(
        zip(
            *pq.read_table(f"{data_dir}/labels.parquet", columns=["doc_id", "toxic"])
            .to_pydict()
            .values()
        )
    )
    scored = rows(queries.toxicity_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scored
    )
    held_out = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in true_labels
    }
    assert (
        inputs.load_training_labels(spark, data_dir)
        .filter(col("doc_id").isin(*held_out))
        .isEmpty()
    )
    true_positives = sum(
        predicted and true_labels[doc_id] for doc_id, predicted in held_out.items()
    )
    assert true_positives >= 0.9 * sum(
        map(true_labels.get, held_out)
    ) and true_positives >= 0.95 * sum(held_out.values())


def test_held_out_precision_and_recall_when_one_third_of_rows_are_toxic_duplicates(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    texts = load_sample_texts(data_dir)
    labels = rows(inputs.load_training_labels(spark, data_dir), "doc_id", "toxic")
    toxic_text = next(
        texts[doc_id] for doc_id, toxic in labels if toxic and len(texts[doc_id]) > 5000
    )
    duplicates = dict.fromkeys(range(-(len(labels) // 2), 0), toxic_text)
    docs = documents(spark, (texts | duplicates).values(), list(texts | duplicates))
    trained_model = toxicity.train(
        docs,
        create_labels_df(spark, [*labels, *((doc_id, 1) for doc_id in duplicates)]),
    )
    held_out = docs.join(
        inputs.read(spark, data_dir, "labels").filter(inputs.is_held_out()), "doc_id"
    )
    outcomes = rows(toxicity.classify(held_out, trained_model), "toxic", "predicted")
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 0.9 * (
        true_positives + false_negatives
    ) and true_positives >= 0.95 * (true_positives + false_positives)
