"""Incrementally load a star schema into a table store. Surrogate keys never change once assigned."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tidystar.jobs.social.cleaning import clean_answers
from tidystar.jobs.social.star import build_static_dimensions, to_facts
from tidystar.models.social import FEED_LAYOUT, SOCIAL_SURVEY
from tidystar.models.spec import (
    INGESTION_ORDER,
    Field,
    Table,
    id_field,
    build_quarantine_table,
)
from tidystar.operators.columns import nullify_missing_values
from tidystar.operators.dimensions import extend_dimension
from tidystar.operators.increments import apply_batches, merge_versions
from tidystar.operators.rules import not_null, split_valid_invalid
from tidystar.plans.concurrency import run_concurrently
from tidystar.sources.store import TableStore, Transaction

MERGE_JOB = "merge_answers"

GENDERS = Table("gender_ref", (id_field("gender_id"), Field("gender")), ("gender_id",))
AGE_GROUPS = Table(
    "age_group_ref", (id_field("age_group_id"), Field("age_group")), ("age_group_id",)
)

FACTS = Table(
    "answer_facts",
    (
        *(
            field
            for field in SOCIAL_SURVEY.fields
            if field.name not in FEED_LAYOUT.sources
        ),
        Field("age_group"),
        Field("gender_code"),
        id_field("gender_id"),
        id_field("age_group_id"),
        Field("country_id", "bigint"),
        Field("platform_id", "bigint"),
    ),
    ("row_id",),
)

LATEST_FACTS = Table(
    "latest_answer_facts", (*FACTS.fields, Field("answers", "bigint")), ("user_id",)
)

QUARANTINE = build_quarantine_table(SOCIAL_SURVEY)


def upsert_dimensions_and_build_facts(tx: Transaction, answers: DataFrame) -> DataFrame:
    """Insert new dimension members from raw responses in ingestion order, and return the responses as fact rows."""
    clean_df = clean_answers(nullify_missing_values(answers))

    def upsert_dimension(table: Table) -> None:
        extend_dimension(tx, table, clean_df, table.columns[1:], INGESTION_ORDER)

    static_dimensions = {
        Table.of(name, df.dtypes): df
        for name, df in build_static_dimensions(tx.spark).items()
    }
    initial_loads = (
        partial(tx.append, table, df)
        for table, df in static_dimensions.items()
        if tx.is_unwritten(table)
    )
    run_concurrently(
        tx.spark,
        partial(upsert_dimension, GENDERS),
        partial(upsert_dimension, AGE_GROUPS),
        *initial_loads
    )
    return to_facts(clean_df, tx.read(GENDERS), tx.read(AGE_GROUPS))


def _merge(tx: Transaction, answers: DataFrame) -> None:
    valid_df, invalid_df = split_valid_invalid(answers, [not_null("user_id")])
    facts_df, existing_df, _ = run_concurrently(
        tx.spark,
        lambda: upsert_dimensions_and_build_facts(tx, valid_df),
        lambda: tx.delete(LATEST_FACTS, valid_df.select("user_id").distinct()),
        lambda: tx.append(QUARANTINE, invalid_df),
    )
    versions_df = existing_df.unionByName(facts_df.withColumn("answers", lit(1)))
    tx.append(
        LATEST_FACTS,
        merge_versions(versions_df, "user_id", INGESTION_ORDER, {"answers": F.sum}),
    )


def merge_answers(store: TableStore, answers: DataFrame, increments: int = 1) -> None:
    """Upsert new batches into the stored star schema, keeping each user's latest response and total response count."""
    apply_batches(store, MERGE_JOB, answers, _merge, increments)
