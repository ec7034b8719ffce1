"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input schema, including extra columns, and keep ``n_chars`` up to date. Null and empty texts pass
through and are packed as a single EOS token, unless the classifier has learnt to reject them. The second stage keeps
one row per id, but does not treat null ids as duplicates of each other. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tidystar.functions.text import quoted
from tidystar.llm import inputs, toxicity
from tidystar.llm.jaccard_join import drop_near_duplicates
from tidystar.llm.packing import pack_documents
from tidystar.llm.pseudonyms import pseudonymize
from tidystar.llm.suffix_dedup import remove_earlier_strings
from tidystar.plans.sizing import repartition_small_scan
from tidystar.plans.workspace import materialize, scratch_scope


def _apply_text_transform(docs: DataFrame, transform) -> DataFrame:
    """Apply ``transform`` and take only its ``text`` output, so columns it adds cannot overwrite input columns."""
    transformed_df = transform(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return transformed_df.select(
        *(
            updated_columns.get(name, col(f"row.{quoted(name)}")).alias(name)
            for name in docs.columns
        )
    )


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train the toxicity classifier on the labelled documents in ``sf_dir`` and filter out documents it flags."""
    model = toxicity.train(
        inputs.read(spark, sf_dir, "documents"),
        inputs.load_training_labels(spark, sf_dir),
    )
    return toxicity.drop_toxic(repartition_small_scan(docs, "doc_id"), model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of at least 50 bytes, keeping each only in the first document that contains it."""
    return _apply_text_transform(docs, remove_earlier_strings)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms."""
    return _apply_text_transform(
        docs, lambda df: pseudonymize(df, inputs.get_pseudonym_key(spark))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting chunks, with their ids, into 2,048-token sequences."""
    return pack_documents(docs, inputs.get_tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in shared scratch space."""
    docs = inputs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), outlive_scope=True)
    return docs
