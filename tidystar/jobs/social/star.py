"""Normalize cleaned responses into a star schema: four dimensions and a fact table that references them."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidystar.jobs.audit.trail import Clock, utc_now
from tidystar.jobs.cleaning import audited_input
from tidystar.jobs.social.cleaning import CATEGORY, clean_answer_file
from tidystar.models.social import (
    COUNTRY_CODES,
    FEED_LAYOUT,
    PLATFORM_CODES,
    SOCIAL_SURVEY,
    ColumnLayout,
    detect_layout,
)
from tidystar.models.spec import Table
from tidystar.operators.columns import drop_columns, require_columns, union_all
from tidystar.operators.dimensions import derive_dimension, static_dimension_id
from tidystar.operators.joins import join_dimension
from tidystar.plans.concurrency import run_concurrently
from tidystar.plans.workspace import materialize
from tidystar.sources import files
from tidystar.sources.csv import (
    POSITION,
    clean_output_path,
    read_csv,
    read_csv_output,
    write_csv,
    zone_path,
)
from tidystar.sources.store import TableStore
from tidystar.sources.tables import create_dataframe

FACT_FILE = "normalized_social_media_data"


class StarSchema(NamedTuple):
    """The fact table and the dimensions ``gender_ref``, ``age_group_ref``, ``country_ref`` and ``platform_ref``."""

    facts: DataFrame
    dimensions: dict[str, DataFrame]
    layout: ColumnLayout


def build_static_dimensions(
    spark: SparkSession, layout: ColumnLayout = FEED_LAYOUT
) -> dict[str, DataFrame]:
    """Build the country and platform dimensions, whose members do not depend on the input data."""
    country_schema = {
        layout.country_id: "bigint",
        layout.country_name: "string",
        layout.country_code: "string",
    }
    platform_schema = {
        layout.platform_id: "bigint",
        layout.platform_code: "bigint",
        layout.platform_name: "string",
    }
    dimension_specs = {
        "country_ref": (
            country_schema,
            [
                (n, name, code)
                for n, (name, code) in enumerate(COUNTRY_CODES.items(), 1)
            ],
        ),
        "platform_ref": (
            platform_schema,
            [
                (n, code, name)
                for n, (name, code) in enumerate(PLATFORM_CODES.items(), 1)
            ],
        ),
    }
    return {
        name: create_dataframe(
            spark,
            Table.of(name, schema.items()),
            (dict(zip(schema, row)) for row in rows),
        )
        for name, (schema, rows) in dimension_specs.items()
    }


def to_facts(
    clean_df: DataFrame,
    gender_dim: DataFrame,
    age_group_dim: DataFrame,
    row_key: str = "row_id",
) -> DataFrame:
    """Replace age, gender, country and platform with surrogate keys. Both input dimensions are ``(id, value)`` tables.

    A null gender or age group is a regular dimension member. An unknown country or platform gets a null key.
    """
    layout = detect_layout(clean_df.columns)
    for dimension, join_key in (
        (gender_dim, layout.gender),
        (age_group_dim, layout.age_group),
    ):
        lookup_df = dimension.toDF(dimension.columns[0], join_key)
        clean_df = join_dimension(
            clean_df, lookup_df, join_key, null_safe=True, spread_by=row_key
        )
    static_keys = {
        layout.country_id: static_dimension_id(layout.country, COUNTRY_CODES),
        layout.platform_id: static_dimension_id(layout.platform, PLATFORM_CODES),
    }
    return drop_columns(clean_df.withColumns(static_keys), layout.sources)


def build_star(clean_df: DataFrame) -> StarSchema:
    """Build the star schema. Derived keys are assigned in ``row_id`` order, falling back to the CSV ``POSITION``."""
    spark = clean_df.sparkSession
    layout = detect_layout(clean_df.columns)
    require_columns(clean_df, [*layout.sources, layout.age_group])
    indexed_df = clean_df.withColumn(
        "_order", col("row_id" if "row_id" in clean_df.columns else POSITION)
    ).drop(POSITION)
    first_seen_df = materialize(
        indexed_df.groupBy(layout.gender, layout.age_group).agg(
            F.min("_order").alias("_order")
        )
    )
    gender_dim, age_group_dim = run_concurrently(
        spark,
        partial(
            derive_dimension,
            first_seen_df,
            [layout.gender],
            ["_order"],
            layout.gender_id,
        ),
        partial(
            derive_dimension,
            first_seen_df,
            [layout.age_group],
            ["_order"],
            layout.age_group_id,
        ),
    )
    derived_dimensions = {
        "gender_ref": gender_dim.toDF(layout.gender_id, layout.gender_name),
        "age_group_ref": age_group_dim.toDF(layout.age_group_id, layout.age_group_name),
    }
    facts_df = to_facts(indexed_df, gender_dim, age_group_dim, row_key="_order").drop(
        "_order"
    )
    return StarSchema(
        facts_df, derived_dimensions | build_static_dimensions(spark, layout), layout
    )


def write_star(star: StarSchema, folder: str) -> tuple[StarSchema, int]:
    """Overwrite the five CSV outputs and return the written star schema and its fact row count.

    Surrogate keys differ between runs, so existing facts are truncated before any dimension changes and new facts
    are written last. If the job fails partway, readers never see facts alongside dimensions from another run.
    """
    spark = star.facts.sparkSession
    fact_path = f"{folder}/{FACT_FILE}.csv"
    if files.exists(spark, fact_path):
        write_csv(star.facts.filter("false"), fact_path, mark_complete=False)
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, f"{folder}/{name}.csv")
            for name, df in star.dimensions.items()
        ),
    )
    fact_count = write_csv(star.facts, fact_path)
    written_dimensions = {
        name: read_csv_output(spark, f"{folder}/{name}.csv", df.dtypes)
        for name, df in star.dimensions.items()
    }
    return (
        StarSchema(
            read_csv_output(spark, fact_path, star.facts.dtypes),
            written_dimensions,
            star.layout,
        ),
        fact_count,
    )


def normalize_file(spark: SparkSession, source: str, folder: str) -> StarSchema:
    """Normalize a cleaned CSV into ``folder`` and return the written star schema."""
    clean_df = read_csv(spark, str(source), SOCIAL_SURVEY.types, add=[POSITION])
    star, _ = write_star(build_star(clean_df), str(folder))
    return star


def raw_to_star(
    spark: SparkSession,
    source: str,
    audit: TableStore,
    category: str = CATEGORY,
    clock: Clock = utc_now,
) -> StarSchema:
    """Process a raw CSV through the clean and normalized zones, auditing both stages.

    A restart skips cleaning if the raw files and the completed clean output are unchanged since the last run.
    """
    source = files.to_absolute_path(spark, str(source))
    clean_path = clean_output_path(source)
    job = f"clean:{source}"

    def get_fingerprints() -> list[str] | None:
        if not (
            files.exists(spark, source) and files.is_write_complete(spark, clean_path)
        ):
            return None
        listings = run_concurrently(
            spark,
            *(partial(files.describe, spark, path) for path in (source, clean_path)),
        )
        return [listing.fingerprint for listing in listings]

    saved_fingerprints = audit.snapshot().progress(job)
    if saved_fingerprints is None or saved_fingerprints != get_fingerprints():
        clean_answer_file(spark, source, audit, category, clock)
        audit.retrying(lambda tx: tx.note_progress(job, get_fingerprints()))

    with audited_input(
        audit, clean_path, category, SOCIAL_SURVEY.types, clock, add=[POSITION]
    ) as (clean_df, run):
        star, fact_count = write_star(
            build_star(clean_df), zone_path(source, "normalized")
        )
        run.initial_count_of_records = run.count_of_processed_records = fact_count
    return star


def count_facts_by_member(star: StarSchema) -> DataFrame:
    """Return every member of the four dimensions with the number of fact rows that reference it."""
    layout = star.layout
    dimension_columns = {
        "gender_ref": (layout.gender_id, layout.gender_name, "NULL"),
        "age_group_ref": (layout.age_group_id, layout.age_group_name, "NULL"),
        "country_ref": (layout.country_id, layout.country_name, layout.country_code),
        "platform_ref": (
            layout.platform_id,
            layout.platform_name,
            layout.platform_code,
        ),
    }
    members_df = union_all(
        star.dimensions[table].selectExpr(
            f"'{table}' AS ref_table",
            f"{key} AS member_id",
            f"{name} AS member_name",
            f"string({code}) AS member_code",
        )
        for table, (key, name, code) in dimension_columns.items()
    )
    stack_args = ", ".join(
        f"'{table}', {key}" for table, (key, _, _) in dimension_columns.items()
    )
    fact_counts_df = (
        star.facts.selectExpr(
            f"stack({len(dimension_columns)}, {stack_args}) AS (ref_table, member_id)"
        )
        .groupBy("ref_table", "member_id")
        .agg(count("*").alias("fact_rows"))
    )
    return members_df.join(fact_counts_df, ["ref_table", "member_id"], "left").fillna(
        {"fact_rows": 0}
    )
