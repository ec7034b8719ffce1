"""Entry points for the social survey jobs and reports. Each reads a data directory and writes only to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tidystar.jobs.social import (
    cleaning,
    learning,
    reports,
    star,
    stored_star,
    validation,
)
from tidystar.models.audit import MESSAGES, RECORD_ERRORS, RUNS
from tidystar.models.social import SOCIAL_SURVEY
from tidystar.sources.csv import export_csv, zone_path
from tidystar.sources.store import TableStore
from tidystar.sources.tables import load


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SOCIAL_SURVEY)


def social_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the responses as a raw CSV, run the audited cleaning job, and return the cleaned rows."""
    source = export_csv(_load_responses(spark, data_dir), SOCIAL_SURVEY)
    return cleaning.clean_answer_file(spark, source, TableStore.scratch(spark))


def social_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize a CSV of cleaned responses into a star schema and return the written fact table."""
    source = export_csv(
        cleaning.clean_answers(_load_responses(spark, data_dir)),
        SOCIAL_SURVEY,
        zone="clean",
    )
    return star.normalize_file(spark, source, zone_path(source, "normalized")).facts


def social_raw_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and normalize in one restartable job, and return the fact row count per dimension member."""
    source = export_csv(_load_responses(spark, data_dir), SOCIAL_SURVEY)
    return star.count_facts_by_member(
        star.raw_to_star(spark, source, TableStore.scratch(spark))
    )


def social_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses in batches, quarantining and logging invalid rows, and return per-batch counts."""
    source = export_csv(
        _load_responses(spark, data_dir), SOCIAL_SURVEY, folder_per_batch=True
    )
    return validation.load_validated(spark, source, TableStore.scratch(spark))


def social_incremental_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batches into a stored star schema in two increments and return each user's latest response."""
    store = TableStore.scratch(spark)
    stored_star.merge_answers(store, _load_responses(spark, data_dir), increments=2)
    return store.read(stored_star.LATEST_FACTS).select(
        "user_id",
        "row_id",
        "answers",
        "age_group",
        "gender_id",
        "age_group_id",
        "country_id",
        "platform_id",
    )


def validate_survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every response with its validation rule violations."""
    return validation.validate_responses(_load_responses(spark, data_dir)).select(
        "row_id", "user_id", "error_count", "broken_rules"
    )


def record_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the full text of each invalid response to a copy of the stored error log under a new run ID."""
    store = TableStore.copy_of(spark, data_dir, RUNS, RECORD_ERRORS)
    return validation.log_invalid_responses(store, _load_responses(spark, data_dir))


def column_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log column-level errors for each invalid response, adding new error messages to the catalog."""
    store = TableStore.copy_of(spark, data_dir, RECORD_ERRORS, MESSAGES)
    return validation.log_rule_violations(store, _load_responses(spark, data_dir))


def country_alias_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up country IDs using an alias list so that values such as USA and UK still match."""
    return reports.match_countries(
        _load_responses(spark, data_dir).select("row_id", "country")
    )


def users_by_age_group_and_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by age group and platform."""
    return reports.count_users_by_age_and_platform(_load_responses(spark, data_dir))


def survey_star_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate media time over every combination of the star schema's dimensions, with subtotals."""
    return reports.build_media_time_cube(_load_responses(spark, data_dir))


def approx_survey_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of three survey columns per age group, as a basis for range rules."""
    return reports.compute_response_quantiles(_load_responses(spark, data_dir))


def survey_impute_social_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return social media hours for every response, imputed from the other survey data where necessary."""
    return learning.impute_social_time(_load_responses(spark, data_dir)).select(
        "row_id", "social_hrs", "imputed"
    )


def survey_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents into five usage segments, which form a fifth dimension of the star schema."""
    segmented_df = learning.segment_respondents(
        TableStore.scratch(spark), _load_responses(spark, data_dir)
    )
    return segmented_df.select("row_id", "segment_id", "centre_distance")
