"""Machine learning on survey responses: regression imputation and k-means segmentation by media usage."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit

from tidystar.jobs.social.reports import valid_hours_or_null
from tidystar.models.spec import Field, Table
from tidystar.operators.kmeans import fit_kmeans
from tidystar.sources.store import TableStore
from tidystar.sources.tables import create_dataframe

TARGET = "daily_social_media_hrs"
PREDICTORS = (
    "daily_messaging_hrs",
    "daily_video_hrs",
    "daily_gaming_hrs",
    "screen_hrs",
)

SEGMENT_FEATURES = (
    "daily_messaging_hrs",
    "daily_video_hrs",
    "daily_gaming_hrs",
    "daily_music_hrs",
    "reading_hrs",
)

SEGMENTS = Table(
    "segment_ref",
    (
        Field("segment_id", "int"),
        *(Field(f"mean_{name}", "double") for name in SEGMENT_FEATURES),
        Field("answers", "bigint"),
    ),
    ("segment_id",),
)

_COLLINEARITY_TOLERANCE = 1e-11


def _valid_hours_predicate(columns: tuple[str, ...]) -> str:
    return " AND ".join(f"{name} BETWEEN 0 AND 24" for name in columns)


def _predict_hours(responses: DataFrame) -> Column:
    """Return the least-squares prediction, fitted from means and covariances computed in a single pass."""
    columns = (*PREDICTORS, TARGET)
    row_count, means, covariances = (
        responses.filter(_valid_hours_predicate(columns))
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({name})' for name in columns)})",
            f"array({', '.join(f'covar_pop({a}, {b})' for a in PREDICTORS for b in columns)})",
        )
        .first()
    )
    if not row_count:
        return lit(None).cast("double")
    cov_matrix = np.reshape(covariances, (len(PREDICTORS), len(columns)))
    cov_xx = cov_matrix[:, :-1]
    cov_xy = cov_matrix[:, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    if (
        not stddevs.all()
        or np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        < _COLLINEARITY_TOLERANCE
    ):
        return lit(means[-1])
    prediction = lit(means[-1])
    for name, mean, coefficient in zip(
        PREDICTORS, means, np.linalg.solve(cov_xx, cov_xy)
    ):
        prediction += float(coefficient) * coalesce(
            valid_hours_or_null(name) - mean, lit(0.0)
        )
    return greatest(lit(0.0), least(lit(24.0), prediction))


def impute_social_time(responses: DataFrame) -> DataFrame:
    """Add ``social_hrs`` and an ``imputed`` flag, filling null or invalid hours by linear regression on ``PREDICTORS``.

    A null or invalid predictor is replaced by its mean. If the fit has no unique solution, the target mean is used.
    """
    reported_hours = valid_hours_or_null(TARGET)
    return responses.withColumns(
        {
            "social_hrs": coalesce(reported_hours, _predict_hours(responses)),
            "imputed": reported_hours.isNull(),
        }
    )


def segment_respondents(
    store: TableStore, responses: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Assign responses with all five features valid to k-means segments, and store the segments as a dimension."""
    valid_df = responses.filter(_valid_hours_predicate(SEGMENT_FEATURES))
    model = fit_kmeans(valid_df, SEGMENT_FEATURES, num_segments)
    segment_rows = (
        dict(zip(SEGMENTS.columns, (segment_id, *centroid.tolist(), int(size))))
        for segment_id, (centroid, size) in enumerate(zip(model.means, model.sizes), 1)
    )
    with store.transaction() as tx:
        tx.replace(SEGMENTS, create_dataframe(store.spark, SEGMENTS, segment_rows))
    return model.assign(valid_df)
