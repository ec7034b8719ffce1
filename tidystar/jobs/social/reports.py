"""Analytical reports for the social survey star schema."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    lit,
    percentile_approx,
    when,
)

from tidystar.functions.codes import decode
from tidystar.functions.convert import is_finite_sql
from tidystar.functions.text import normalize_code, missing_to_null
from tidystar.jobs.social.cleaning import age_group
from tidystar.models.social import COUNTRY_CODES, GENDER_CODES, PLATFORM_CODES
from tidystar.operators.dimensions import derive_dimension, static_dimension_id
from tidystar.operators.joins import join_dimension

# Alternative spellings of known countries, in addition to their names and codes.
COUNTRY_ALIASES = (("USA", "United States"), ("UK", "United Kingdom"))

QUANTILE_COLUMNS = ("daily_social_media_hrs", "screen_hrs", "monthly_income_usd")
PERCENTILES = (1, 25, 50, 75, 99)
QUANTILE_ACCURACY = 2000


def valid_hours_or_null(column: str) -> Column:
    """Return the column's value if it is between 0 and 24 hours, otherwise null."""
    return F.expr(f"if({column} BETWEEN 0 AND 24, {column}, NULL)")


def _known_platform_or_null() -> Column:
    return decode("primary_platform", {name: name for name in PLATFORM_CODES})


def count_users_by_age_and_platform(responses_df: DataFrame) -> DataFrame:
    """Count responses and distinct users by age group and platform. Unknown platforms form one group."""
    bucketed_df = responses_df.select(
        "row_id",
        "user_id",
        age_group(col("age")).alias("age_group"),
        _known_platform_or_null().alias("platform_name"),
    )
    counts_df = bucketed_df.groupBy("age_group", "platform_name").agg(
        count("*").alias("answers"), count_distinct("user_id").alias("user_count")
    )
    age_group_dim = derive_dimension(
        bucketed_df, ["age_group"], ["row_id"], "age_group_id"
    )
    return join_dimension(
        counts_df, age_group_dim, "age_group", null_safe=True, spread_by="platform_name"
    ).select(
        "age_group_id",
        static_dimension_id("platform_name", PLATFORM_CODES).alias("platform_id"),
        *counts_df.columns,
    )


def build_media_time_cube(responses_df: DataFrame) -> DataFrame:
    """Build a cube of average social media and screen hours over the four dimensions; subtotals show ``ALL``.

    Responses are pre-aggregated to the finest grain, so the cube's 16x expansion applies to only a few thousand rows.
    """
    dimensions = {
        "age_group": age_group(col("age")),
        "gender_code": decode("gender", GENDER_CODES),
        "country_code": decode("country", COUNTRY_CODES),
        "platform_name": _known_platform_or_null(),
    }
    measures = {
        "social": valid_hours_or_null("daily_social_media_hrs"),
        "screen": valid_hours_or_null("screen_hrs"),
    }
    preaggregated_df = responses_df.groupBy(
        *(expr.alias(name) for name, expr in dimensions.items())
    ).agg(
        count("*").alias("rows"),
        *(F.sum(expr).alias(f"{name}_sum") for name, expr in measures.items()),
        *(count(expr).alias(f"{name}_count") for name, expr in measures.items()),
    )
    cube_df = preaggregated_df.cube(*dimensions).agg(
        *(grouping(name).alias(f"all_{name}") for name in dimensions),
        F.sum("rows").alias("answers"),
        *(
            F.expr(f"try_divide(sum({name}_sum), sum({name}_count))").alias(
                f"avg_{name}_hrs"
            )
            for name in measures
        ),
    )
    dimension_exprs = (
        f"if(all_{name} = 1, 'ALL', {name}) AS {name}" for name in dimensions
    )
    return cube_df.selectExpr(
        *dimension_exprs, "answers", "avg_social_hrs", "avg_screen_hrs"
    )


def match_countries(
    responses_df: DataFrame,
    countries: Mapping[str, str] = COUNTRY_CODES,
    aliases: Iterable[tuple[str, str]] = COUNTRY_ALIASES,
) -> DataFrame:
    """Look up ``country_id`` and ``country_code`` by name, code or alias, recording the match type in ``matched_by``.

    Any match other than the exact name counts as an alias, ignoring case and surrounding spaces. There is no
    fuzzy matching. Raises ``ValueError`` if a spelling maps to two countries or an alias to an unknown country.
    """
    country_lookup: dict[str, str] = {}
    for spelling, name in [
        *((name, name) for name in countries),
        *zip(countries.values(), countries),
        *aliases,
    ]:
        if name not in countries:
            raise ValueError(f"alias {spelling!r} names the unlisted country {name!r}")
        if country_lookup.setdefault(spelling.strip(" ").lower(), name) != name:
            raise ValueError(f"{spelling!r} stands for more than one country")
    matched_by = (
        when(missing_to_null("country").isNull(), "missing")
        .when(col("_name") == col("country"), "name")
        .when(col("_name").isNotNull(), "alias")
        .otherwise("unmatched")
    )
    resolved_df = responses_df.withColumn(
        "_name",
        when(
            missing_to_null("country").isNotNull(),
            decode(normalize_code("country"), country_lookup),
        ),
    )
    country_columns = {
        "country_id": static_dimension_id("_name", countries),
        "country_code": decode("_name", countries),
    }
    return (
        resolved_df.withColumns(country_columns)
        .withColumn("matched_by", matched_by)
        .drop("_name")
    )


def compute_response_quantiles(responses_df: DataFrame) -> DataFrame:
    """Compute approximate percentiles of finite values per age group, using mergeable sketches (0.05% rank error)."""
    stack_args = ", ".join(f"'{name}', {name}" for name in QUANTILE_COLUMNS)
    unpivoted_df = responses_df.select(
        age_group(col("age")).alias("age_group"),
        F.expr(f"stack({len(QUANTILE_COLUMNS)}, {stack_args}) AS (column_name, value)"),
    )
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        unpivoted_df.filter(is_finite_sql("value"))
        .groupBy("age_group", "column_name")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .withColumn("points", lit(list(PERCENTILES)))
        .selectExpr(
            "*", "inline(arrays_zip(points, estimates)) AS (percent_point, estimate)"
        )
        .select("age_group", "column_name", "percent_point", "value_count", "estimate")
    )
