"""Predict an incident's category from its description.

The model is a decision list (Yarowsky, 1994). Each word and each full description is a feature that predicts the
category it most often occurs with, and a description is classified by its highest-confidence feature. Word features
generalize to unseen descriptions and can override an incorrect label on a rare description. The model is a table
of counts, so it has no size limit and does not depend on partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lower,
    md5,
    unhex,
    when,
)

from tidystar.operators.joins import join_dimension
from tidystar.plans.workspace import materialize

# Pseudocount of occurrences with other categories, added so that rare features get low confidence.
CONFIDENCE_SMOOTHING = 2

# Word features may override exact matches only if accuracy stays at or above this fraction of exact-match accuracy.
MIN_AGREEMENT = 0.9

# A description with at least this many rows in one category is classified by exact match alone.
MIN_EXACT_MATCH_ROWS = 10


def _majority_vote(label_counts: DataFrame, key: str) -> DataFrame:
    """Return the most frequent ``category`` per key, with its row count (``hits``) and smoothed ``confidence``."""
    return (
        label_counts.groupBy(key, "category")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(key)
        .agg(
            expr("min(struct(-rows, category)).category").alias("category"),
            F.max("rows").alias("hits"),
            expr(f"max(rows) / (sum(rows) + {CONFIDENCE_SMOOTHING})").alias(
                "confidence"
            ),
        )
    )


def _predict_from_words(text_counts: DataFrame) -> DataFrame:
    """For each ``text_id``, return the confidence and category of its highest-confidence word as ``by_words``.

    An empty token is added to every description as a fallback that predicts the most common category.
    """
    tokenize_sql = r"explode(array_distinct(array_append(regexp_extract_all(text, r'\p{L}+', 0), ''))) AS word"
    tokens = text_counts.selectExpr("text_id", "category", "rows", tokenize_sql)
    word_rules = materialize(
        _majority_vote(tokens.filter("category IS NOT NULL"), "word")
    )
    prediction_sql = "struct(if(word = '', 0D, confidence) AS confidence, category)"
    matches = join_dimension(
        tokens.select("text_id", "word"),
        word_rules,
        "word",
        how="inner",
        spread_by="text_id",
    )
    return matches.groupBy("text_id").agg(
        expr(f"max({prediction_sql})").alias("by_words")
    )


def _predict_categories(reports: DataFrame) -> DataFrame:
    """Return the predicted category and confidence for each ``text_id``, or no rows if no report is labeled."""
    text_counts = materialize(
        reports.groupBy("text_id", "text", "category").agg(count("*").alias("rows"))
    )
    label_counts = text_counts.filter("category IS NOT NULL")
    text_rules = _majority_vote(label_counts, "text_id").selectExpr(
        "text_id", "hits", "struct(confidence, category) AS by_text"
    )
    candidates = materialize(
        _predict_from_words(text_counts).join(text_rules, "text_id", "left")
    )

    best_match = when(col("hits") >= MIN_EXACT_MATCH_ROWS, col("by_text")).otherwise(
        greatest("by_text", "by_words")
    )
    exact_match_first = coalesce("by_text", "by_words")
    scored = candidates.withColumn("category", best_match.category).join(
        label_counts, ["text_id", "category"], "left"
    )
    correct_count, baseline_count = scored.agg(F.sum("rows"), F.sum("hits")).first()
    prediction = (
        best_match
        if (correct_count or 0) >= MIN_AGREEMENT * (baseline_count or 0)
        else exact_match_first
    )
    return candidates.select(
        "text_id",
        prediction.category.alias("predicted_category"),
        prediction.confidence.alias("confidence"),
    )


def impute_categories(reports: DataFrame) -> DataFrame:
    """For reports with a description, add ``predicted_category``, its ``confidence`` and ``filled_category``."""
    text_df = reports.filter("description IS NOT NULL").withColumn(
        "text", lower("description")
    )
    text_df = text_df.withColumn("text_id", unhex(md5("text")))
    predictions = join_dimension(
        text_df.drop("text"),
        _predict_categories(text_df),
        "text_id",
        spread_by="row_id",
    ).drop("text_id")
    return predictions.withColumns(
        {
            "filled_category": coalesce("category", "predicted_category"),
            "was_filled": isnull("category"),
        }
    )


def find_suspect_categories(
    reports: DataFrame, min_confidence: float = 0.9
) -> DataFrame:
    """Return reports whose category differs from a high-confidence prediction, ignoring case and surrounding spaces."""
    is_mismatch = "lower(trim(category)) != lower(trim(predicted_category))"
    mismatches = (
        impute_categories(reports)
        .filter(is_mismatch)
        .filter(col("confidence") >= min_confidence)
    )
    return mismatches.select(
        "row_id",
        "incident_num",
        "description",
        "category",
        "predicted_category",
        "confidence",
    )
