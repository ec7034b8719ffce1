"""Tests that each pipeline stage transforms the previous stage's output. The toxic word and email are fictitious."""

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tidystar.llm import inputs
from tidystar.plans.workspace import materialize


def write_input_tables(spark, data_dir, docs, toxic_ids, labelled_ids) -> str:
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id in toxic_ids)) for doc_id in labelled_ids],
        "doc_id long, toxic int",
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_cleans_injected_cases_and_preserves_clean_documents(spark, tmp_path):
    toxic_ids = set(range(0, 200, 5))
    texts = {
        doc_id: generate_text(doc_id, 80) + " grimwad" * (doc_id in toxic_ids)
        for doc_id in range(200)
    }
    texts |= {
        200: texts[1],
        201: edited(texts[2], 0, 1),
        202: f"{generate_text(202, 90)}\n{texts[3]}",
        203: "jo@example.com",
    }
    texts |= {
        204: None,
        205: "",
        206: generate_text(206, 20_000),
        None: "without an id",
    }
    docs = documents(spark, [*texts.values(), texts[4]], [*texts, 4])
    data_dir = write_input_tables(
        spark,
        tmp_path,
        with_conflicting_columns(docs, "removed", "findings"),
        toxic_ids,
        range(150),
    )

    docs = inputs.read(spark, data_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == inputs.read(spark, data_dir, "documents").dtypes
        output_rows = rows(docs)
        assert {row[2:-1] for row in output_rows} == {
            (*CONFLICTING_COLUMNS, "removed", "findings")
        }
        assert all(row[-1] == len(row[1]) for row in output_rows if row[1] is not None)
        stage_outputs[name] = {row[0]: row[1] for row in output_rows}

    assert stage_outputs["toxicity"] == {
        doc_id: text for doc_id, text in texts.items() if doc_id not in toxic_ids
    }
    assert stage_outputs["toxicity"].keys() - stage_outputs[
        "near_duplicates"
    ].keys() == {200, 201} and len(output_rows) == len(stage_outputs["pii"])
    assert stage_outputs["suffix_array_dedup"] == stage_outputs["near_duplicates"] | {
        202: f"{generate_text(202, 90)}\n",
        204: "",
    }
    assert [
        doc_id
        for doc_id, text in stage_outputs["pii"].items()
        if text != stage_outputs["suffix_array_dedup"][doc_id]
    ] == [203]

    token_ids_by_doc = dict.fromkeys(stage_outputs["pii"], [])
    for doc_id, _, ids in rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "start", "ids"
    ):
        token_ids_by_doc[doc_id] = token_ids_by_doc[doc_id] + ids
    decode = Tokenizer.from_file(inputs.get_tokenizer_path("byte_bpe_50k.json")).decode
    assert {
        doc_id: (decode(ids[:-1]), ids[-1]) for doc_id, ids in token_ids_by_doc.items()
    } == {doc_id: (text, 1) for doc_id, text in stage_outputs["pii"].items()}


def test_handles_empty_input(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(
                spark, write_input_tables(spark, tmp_path, documents(spark, []), (), ())
            )
        )
        == []
    )
