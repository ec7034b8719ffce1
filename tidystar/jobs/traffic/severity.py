"""Logistic regression model that predicts whether a collision is severe from its conditions."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, expr, lit, posexplode
from pyspark.sql.types import StructType

from tidystar.jobs.traffic.model import get_primary_reports
from tidystar.jobs.traffic.reports import is_severe
from tidystar.operators.joins import join_dimension
from tidystar.operators.ordering import number_rows
from tidystar.plans.workspace import materialize

CONDITIONS = (
    "type_of_collision",
    "lighting",
    "weather_1",
    "road_surface",
    "party1_type",
)

# L2 regularization strength: the loss is mean log loss + L2_PENALTY * sum of squared weights.
L2_PENALTY = 0.005

_TRAINING_SCHEMA = (
    StructType()
    .add("label", "double")
    .add("count", "long")
    .add("features", VectorUDT())
)


def _explode_conditions(combinations: DataFrame) -> DataFrame:
    return combinations.select(
        "*", posexplode(array(*CONDITIONS)).alias("condition", "value")
    )


def _join_condition_values(combinations: DataFrame, lookup: DataFrame) -> DataFrame:
    """Explode each combination into one row per condition and join ``lookup`` on (condition, value)."""
    return join_dimension(
        _explode_conditions(combinations),
        lookup,
        ["condition", "value"],
        null_safe=True,
        spread_by=CONDITIONS,
    )


def _fit(labelled_combinations: DataFrame) -> tuple[DataFrame, float]:
    """Fit the model and return the ``weight`` of each (condition, value) pair, including nulls, and the intercept.

    The values are dirty text of unbounded cardinality, so they stay in DataFrames. The optimizer sees only feature indices.
    """
    categories = (
        _explode_conditions(labelled_combinations)
        .select("condition", "value")
        .distinct()
    )
    categories = number_rows(categories, ["condition", "value"], "feature", after=-1)
    num_features = categories.count()
    indices = expr("sort_array(collect_list(int(feature))) AS indices")
    sparse_vector_sql = f"struct(0Y AS type, {num_features} AS size, indices, array_repeat(1D, size(indices)) AS values) AS features"
    training_data = (
        _join_condition_values(labelled_combinations, categories)
        .groupBy(*labelled_combinations.columns)
        .agg(indices)
        .selectExpr("label", "count", sparse_vector_sql)
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=2 * L2_PENALTY,
        standardization=False,
        tol=1e-12,
        maxIter=1000,
    )
    model = regression.fit(materialize(training_data, read_as=_TRAINING_SCHEMA))
    weights = pa.table(
        {"feature": np.arange(num_features), "weight": model.coefficients.toArray()}
    )
    weights = materialize(labelled_combinations.sparkSession.createDataFrame(weights))
    return materialize(categories.join(weights, "feature")), model.intercept


def score_severity(reports: DataFrame) -> DataFrame:
    """Train an L2-regularized logistic regression on the labelled collisions and score all collisions.

    Collisions with the same conditions and label are first aggregated into one weighted row. The fit is the same,
    but each iteration scans only the distinct combinations instead of every collision.
    """
    collisions = materialize(
        get_primary_reports(reports).select(
            "case_id", is_severe().alias("is_severe"), *CONDITIONS
        )
    )
    combinations = materialize(
        collisions.groupBy(
            *CONDITIONS, col("is_severe").cast("double").alias("label")
        ).count()
    )
    min_label, max_label = combinations.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return collisions.select(
            "case_id",
            "is_severe",
            lit(min_label).cast("double").alias("severe_probability"),
        )

    weights, intercept = _fit(combinations.filter("label IS NOT NULL"))
    probability = 1 / (1 + exp(-intercept - F.sum(coalesce("weight", lit(0.0)))))
    terms = _join_condition_values(combinations.select(*CONDITIONS).distinct(), weights)
    scores = materialize(
        terms.groupBy(*CONDITIONS).agg(probability.alias("severe_probability"))
    )
    return join_dimension(
        collisions, scores, CONDITIONS, null_safe=True, spread_by="case_id"
    ).drop(*CONDITIONS)
