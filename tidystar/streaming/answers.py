"""Streaming normalization and validation of survey answers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from tidystar.jobs.social.cleaning import clean_answers
from tidystar.jobs.social.stored_star import (
    AGE_GROUPS,
    FACTS,
    GENDERS,
    upsert_dimensions_and_build_facts,
)
from tidystar.jobs.social.validation import ANSWER_RULES, QUARANTINE
from tidystar.models.social import SOCIAL_SURVEY
from tidystar.models.spec import Field, Table
from tidystar.operators.columns import nullify_missing_values
from tidystar.operators.joins import join_dimension
from tidystar.operators.rules import violates_any, split_valid_invalid
from tidystar.plans.concurrency import run_concurrently
from tidystar.sources.store import Snapshot, TableStore, Transaction
from tidystar.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    add_to_totals,
    start_stream_to_store,
    read_table_stream,
)

CLEAN_ANSWERS = Table(
    "clean_answers",
    (*SOCIAL_SURVEY.fields, Field("age_group"), Field("gender_code")),
    ("row_id",),
)

RULE_TOTALS = Table(
    "rule_totals",
    (
        Field("batch_date", "date"),
        Field("column_name"),
        *(
            Field(name, "bigint")
            for name in ("rows_checked", "rows_broken", "rows_quarantined")
        ),
    ),
    ("batch_date", "column_name"),
)


def normalize_answers(
    source: str, store: TableStore, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append answers to the star schema, committing facts and any new dimension members atomically."""

    def process_batch(tx: Transaction, answers_df: DataFrame) -> None:
        tx.append(FACTS, upsert_dimensions_and_build_facts(tx, answers_df))

    answers_df = read_table_stream(store.spark, source, SOCIAL_SURVEY, pace)
    return start_stream_to_store(
        answers_df, store, "normalize_answers", process_batch, pace
    )


def read_facts_with_dimensions(snapshot: Snapshot) -> DataFrame:
    """Read the fact table joined to the gender and age group dimensions."""
    facts_df = join_dimension(
        snapshot.read(FACTS).drop("age_group"),
        snapshot.read(GENDERS),
        "gender_id",
        spread_by="row_id",
    )
    return join_dimension(
        facts_df, snapshot.read(AGE_GROUPS), "age_group_id", spread_by="row_id"
    )


def validate_answers(
    source: str, store: TableStore, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Route each answer to the clean or quarantine table, and maintain counts per batch date and rule."""

    def process_batch(tx: Transaction, answers_df: DataFrame) -> None:
        valid_df, invalid_df = split_valid_invalid(answers_df, ANSWER_RULES)
        violation_counts_sql = ", ".join(
            f"'{rule.column}', count_if({rule.broken_when})" for rule in ANSWER_RULES
        )
        counts_df = answers_df.groupBy("batch_date").agg(
            count("*").alias("rows_checked"),
            count_if(violates_any(ANSWER_RULES)).alias("rows_quarantined"),
            expr(f"map({violation_counts_sql})").alias("per_rule"),
        )
        counts_df = counts_df.selectExpr(
            "*", "explode(per_rule) AS (column_name, rows_broken)"
        ).drop("per_rule")
        run_concurrently(
            tx.spark,
            lambda: tx.append(
                CLEAN_ANSWERS, clean_answers(nullify_missing_values(valid_df))
            ),
            lambda: tx.append(QUARANTINE, invalid_df),
            lambda: add_to_totals(tx, RULE_TOTALS, counts_df),
        )

    answers_df = read_table_stream(store.spark, source, SOCIAL_SURVEY, pace)
    return start_stream_to_store(
        answers_df, store, "validate_answers", process_batch, pace
    )


def compute_rule_error_rates(snapshot: Snapshot) -> DataFrame:
    """Compute the fraction of answers that violate each rule, per batch date."""
    return snapshot.read(RULE_TOTALS).selectExpr(
        *RULE_TOTALS.columns[:-1],
        "rows_broken / rows_checked AS error_rate",
        "rows_quarantined",
    )
