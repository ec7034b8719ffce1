"""Queries that run each operator with its production settings on a full table from a data directory."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, length, sha2, size

from tidystar.llm import bpe, inputs, spot_signatures, toxicity
from tidystar.llm.jaccard_join import find_similarity_classes
from tidystar.llm.licenses import scan_licenses
from tidystar.llm.neighbours import find_nearest_neighbours
from tidystar.llm.packing import pack_documents
from tidystar.llm.pseudonyms import pseudonymize
from tidystar.llm.recompression import remove_repeated_windows
from tidystar.llm.suffix_dedup import remove_earlier_strings
from tidystar.plans.sizing import repartition_small_scan

_REMOVED_COUNT_EXPR = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, "documents").select("doc_id", "text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return find_similarity_classes(_load_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = _load_documents(spark, data_dir)
    model = toxicity.train(docs, inputs.load_training_labels(spark, data_dir))
    scored = toxicity.classify(repartition_small_scan(docs, "doc_id"), model)
    return scored.select(
        "doc_id", inputs.is_held_out().alias("held_out"), "score", "predicted"
    )


def _ids_sha256(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().astype("<u4")
    offsets = ids.offsets.to_pylist()
    return pa.array(
        [
            hashlib.sha256(values[start:end]).hexdigest()
            for start, end in zip(offsets, offsets[1:])
        ]
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the bytes they decode to."""
    vocabulary = bpe.Vocabulary.read(
        inputs.get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded = bpe.encode(
        repartition_small_scan(_load_documents(spark, data_dir), "doc_id"), vocabulary
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        arrow_udf(_ids_sha256, "string")("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows that occur more than once in the corpus, and summarize the result per document."""
    deduplicated = remove_repeated_windows(_load_documents(spark, data_dir), window=35)
    return deduplicated.selectExpr(
        "doc_id", "n_words", _REMOVED_COUNT_EXPR, "sha2(text, 256) AS kept_sha256"
    )


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's fingerprint similarity to a copy with its last third replaced, and to the next document."""
    config = spot_signatures.SpotSignatureConfig()
    pairs = spot_signatures.pair_with_next_document(
        _load_documents(spark, data_dir), config
    ).withColumn("n_chars", length("text"))
    edit_length = "int(n_chars div 3)"
    pairs = pairs.withColumn(
        "edited",
        expr(f"left(text, n_chars - {edit_length}) || left(next_text, {edit_length})"),
    )
    pairs = pairs.withColumn("edited_signatures", config.signatures(col("edited")))
    original = col("signatures")
    edited = col("edited_signatures")
    return pairs.select(
        "doc_id",
        col("n_chars").cast("bigint"),
        sha2("edited", 256).alias("edited_sha256"),
        spot_signatures.fingerprint(original).alias("fingerprint"),
        spot_signatures.fingerprint(edited).alias("edited_fingerprint"),
        spot_signatures.jaccard_similarity(original, edited).alias("near_edited"),
        spot_signatures.jaccard_similarity(original, col("next_signatures")).alias(
            "near_next"
        ),
        spot_signatures.length_partition(original, 0.8).alias("length_partition"),
    )


def fingerprint_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, find the earliest document with a fingerprint similarity of at least 0.8."""
    return spot_signatures.find_originals(
        _load_documents(spark, data_dir), threshold=0.8
    )


def earlier_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarize the result per document."""
    deduplicated = remove_earlier_strings(_load_documents(spark, data_dir), length=50)
    digest = "sha2(kept_bytes, 256) AS kept_sha256"
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        _REMOVED_COUNT_EXPR,
        "bigint(size(removed)) AS n_spans",
        digest,
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with the spans of the replacements."""
    pseudonymized = pseudonymize(
        repartition_small_scan(_load_documents(spark, data_dir), "doc_id"),
        inputs.get_pseudonym_key(spark),
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(findings)) AS n_replaced", "findings"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses that each document matches or contains."""
    return scan_licenses(_load_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = inputs.read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each piece."""
    tokenizer_path = inputs.get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return pack_documents(
        _load_documents(spark, data_dir), tokenizer_path, capacity=2048, end_id=1
    ).drop("ids")
