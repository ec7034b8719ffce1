"""Batch inbox processing: validate, clean and audit each file independently within one Spark job."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    lit,
    map_from_arrays,
    when,
)

from tidystar.functions.codes import decode
from tidystar.functions.convert import DECIMAL_PATTERN, matches_sql
from tidystar.functions.csv_text import fields_sql
from tidystar.functions.text import (
    sql_literal,
    sql_literals,
    normalize_name,
    missing_to_null_sql,
)
from tidystar.jobs.audit.trail import Clock, record_runs, with_run_timestamps, utc_now
from tidystar.jobs.inbox.parsing import (
    data_records,
    field_by_header_sql,
    parse_deliveries,
)
from tidystar.jobs.parking import cleaning as parking
from tidystar.jobs.social import cleaning as social
from tidystar.models.audit import READ_FAILED, RUNS, SUCCEEDED, TRANSFORM_FAILED
from tidystar.models.social import GENDER_CODES, SENDER_LAYOUT
from tidystar.models.spec import Field, Table, id_field
from tidystar.operators.columns import with_column_no_inline
from tidystar.operators.joins import join_dimension
from tidystar.operators.ordering import with_running_totals
from tidystar.plans.concurrency import run_concurrently
from tidystar.plans.workspace import materialize
from tidystar.sources.store import Snapshot, TableStore, Transaction

CLEAN_RECORDS = Table(
    "clean_records",
    (
        id_field("delivery_id"),
        id_field("record_no"),
        Field("record", "map<string,string>"),
    ),
    ("delivery_id", "record_no"),
)


@dataclass(frozen=True)
class CleaningSpec:
    """Cleaning rules for a category, defined by header name so files with different layouts can share a job.

    A file fails unless it has every header in ``needs`` and the ``numbers`` columns hold only numeric or missing
    values. ``adds`` defines derived string columns as expressions over a record's ``header`` and ``fields``.
    """

    needs: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    drops: tuple[str, ...] = ()
    adds: Mapping[str, Column] = field(default_factory=dict)


def field_by_header(name: str) -> Column:
    """Look up a record's field by header name, for use in :attr:`CleaningSpec.adds`."""
    return expr(field_by_header_sql(sql_literal(name)))


def get_default_cleaning_specs() -> dict[str, CleaningSpec]:
    """Return the parking and social cleaning specs for files that use the source headers."""
    parking_layout = parking.SOURCE_LAYOUT
    social_layout = SENDER_LAYOUT
    return {
        parking.CATEGORY: CleaningSpec(
            needs=parking_layout.needs,
            drops=parking_layout.drops,
            adds={
                code.target: decode(field_by_header(code.source), code.labels)
                for code in parking_layout.codes
            },
        ),
        social.CATEGORY: CleaningSpec(
            needs=(social_layout.age, social_layout.gender),
            numbers=(social_layout.age,),
            adds={
                social_layout.age_group: social.age_group(
                    field_by_header(social_layout.age).try_cast("double")
                ),
                social_layout.gender_code: decode(
                    field_by_header(social_layout.gender), GENDER_CODES
                ),
            },
        ),
    }


def _string_array_sql(values) -> str:
    return f"cast(array({sql_literals(values)}) AS array<string>)"


def _select_by_spec(choices: list[Column], default: Column) -> Column:
    """Select from ``choices`` using the spec index in each row's ``recipe`` column."""
    return coalesce(
        *(when(col("recipe") == index, choice) for index, choice in enumerate(choices)),
        default,
    )


def _matches_spec(spec: CleaningSpec) -> Column:
    conditions = [f"size(array_except({_string_array_sql(spec.needs)}, header)) = 0"]
    for name in spec.numbers:
        is_non_numeric = f"NOT {matches_sql(missing_to_null_sql(field_by_header_sql(sql_literal(name))), DECIMAL_PATTERN)}"
        has_non_numeric = f"exists(array({fields_sql('record')}), fields -> coalesce({is_non_numeric}, false))"
        conditions.append(
            f"NOT exists(slice(records, 2, size(records)), record -> {has_non_numeric})"
        )
    return expr(" AND ".join(conditions))


def validate_deliveries(
    inbox: DataFrame, recipes: Mapping[str, CleaningSpec]
) -> DataFrame:
    """Parse and validate deliveries, adding the spec index (``recipe``) and ``run_status`` columns."""
    category_keys = expr(
        f"transform({_string_array_sql(recipes)}, name -> lower(rtrim(name)))"
    )
    files = parse_deliveries(inbox).withColumn(
        "recipe", array_position(category_keys, normalize_name("category_name")) - 1
    )
    is_valid = _select_by_spec(
        [_matches_spec(spec) for spec in recipes.values()], lit(True)
    )
    status = (
        when(~col("readable"), READ_FAILED)
        .when(is_valid, SUCCEEDED)
        .otherwise(TRANSFORM_FAILED)
    )
    return with_column_no_inline(files, "run_status", status)


def clean_records(files: DataFrame, recipes: list[CleaningSpec]) -> DataFrame:
    """Return the cleaned records of files that passed validation, as maps from column name to value."""
    empty_array = expr(_string_array_sql([]))
    excluded_names = _select_by_spec(
        [expr(_string_array_sql([*spec.drops, *spec.adds])) for spec in recipes],
        empty_array,
    )
    added_names = _select_by_spec(
        [expr(_string_array_sql(spec.adds)) for spec in recipes], empty_array
    )
    added_values = _select_by_spec(
        [array(*spec.adds.values()) for spec in recipes], empty_array
    )
    valid_files = (
        files.filter(col("run_status") == SUCCEEDED)
        .withColumn("kept", array_except("header", excluded_names))
        .withColumn(
            "positions",
            expr("transform(kept, name -> int(array_position(header, name)) - 1)"),
        )
    )
    retained_values = expr(
        f"transform(positions, position -> {missing_to_null_sql('get(fields, position)')})"
    )
    record = map_from_arrays(
        concat("kept", added_names), concat(retained_values, added_values)
    )
    records = data_records(
        valid_files, ["delivery_id", "recipe", "header", "kept", "positions"]
    )
    return records.select("delivery_id", "record_no", record.alias("record"))


def preview_clean_records(
    inbox: DataFrame, recipes: Mapping[str, CleaningSpec]
) -> DataFrame:
    """Return the cleaned records a run would write, without writing or auditing anything."""
    return clean_records(validate_deliveries(inbox, recipes), list(recipes.values()))


def build_run_rows(files: DataFrame) -> DataFrame:
    """Build one audit run row, without run timestamps, for each parsed file with a ``run_status``."""
    return files.selectExpr(
        "delivery_id",
        "category_name",
        "file_path AS file_name",
        "arrived_at AS time_of_arrival",
        "input_file_size",
        "bigint(if(readable, size(records) - 1, 0)) AS initial_count_of_records",
        f"bigint(if(run_status = '{SUCCEEDED}', size(records) - 1, 0)) AS count_of_processed_records",
        "run_status",
    )


def get_pending_deliveries(snapshot: Snapshot, inbox: DataFrame) -> DataFrame:
    """Return deliveries with no recorded run. IDs above the high-water mark need only a scan filter, not a join."""
    high_water_mark = snapshot.read(RUNS).agg(F.max("delivery_id")).first()[0]
    if high_water_mark is None:
        return inbox
    newer = inbox.filter(col("delivery_id") > high_water_mark)
    older = inbox.filter(col("delivery_id") <= high_water_mark)
    late_ids = materialize(
        older.select("delivery_id").join(snapshot.read(RUNS), "delivery_id", "anti")
    )
    return (
        newer
        if late_ids.isEmpty()
        else newer.unionByName(older.join(late_ids, "delivery_id", "semi"))
    )


def process_deliveries(
    tx: Transaction,
    inbox: DataFrame,
    recipes: Mapping[str, CleaningSpec],
    clock: Clock = utc_now,
) -> DataFrame:
    """Append the cleaned records and the file and run audit rows for each delivery, and return the runs.

    Records in a category with no cleaning spec pass through. Failures are recorded as a status, so they never affect
    other files, and a failed file writes no records. Files are parsed and validated once, into a scratch table.
    """
    start = clock()
    files = materialize(validate_deliveries(inbox, recipes))
    run_rows = build_run_rows(files)
    records = clean_records(files, list(recipes.values()))
    run_rows, _ = run_concurrently(
        tx.spark,
        lambda: materialize(run_rows),
        lambda: tx.append(CLEAN_RECORDS, records),
    )
    timestamped_runs = with_run_timestamps(run_rows, start, clock())
    record_runs(tx, timestamped_runs, order_by="delivery_id")
    return timestamped_runs


def run_inbox(
    store: TableStore,
    inbox: DataFrame,
    recipes: Mapping[str, CleaningSpec] | None = None,
    clock: Clock = utc_now,
) -> DataFrame:
    """Process deliveries not yet in the audit trail, and return the run results for every delivery in the inbox."""
    recipes = get_default_cleaning_specs() if recipes is None else recipes
    store.retrying(
        lambda tx: process_deliveries(
            tx, get_pending_deliveries(tx, inbox), recipes, clock
        )
    )
    return (
        store.read(RUNS)
        .join(inbox.select("delivery_id"), "delivery_id")
        .selectExpr(
            "delivery_id",
            "run_status",
            "bigint(input_file_size) AS input_file_size",
            "initial_count_of_records AS initial_count",
            "count_of_processed_records AS processed_count",
        )
    )


def classify_redeliveries(inbox: DataFrame) -> DataFrame:
    """Classify each delivery as first, same, changed or missing, relative to the previous content at its path.

    Content is hashed so that only digests are shuffled. Deliveries with content are numbered globally by path and
    arrival order, so each finds its predecessor by version number, however many deliveries share its path.
    """
    digests = inbox.selectExpr(
        "delivery_id", "file_path", "arrived_at", "unhex(sha2(csv_text, 256)) AS digest"
    )
    order_by = ["file_path", "arrived_at", "delivery_id"]
    versioned = with_running_totals(
        materialize(digests), order_by, {"version": "int(digest IS NOT NULL)"}
    )
    previous = versioned.filter("digest IS NOT NULL").selectExpr(
        "file_path",
        "version",
        "delivery_id AS previous_delivery_id",
        "digest AS previous_digest",
    )
    current = versioned.withColumn("version", expr("version - int(digest IS NOT NULL)"))
    classification_sql = """CASE
        WHEN digest IS NULL THEN 'missing'
        WHEN previous_digest IS NULL THEN 'first'
        WHEN digest = previous_digest THEN 'same'
        ELSE 'changed' END"""
    return join_dimension(
        current, previous, ["file_path", "version"], spread_by="delivery_id"
    ).selectExpr(
        "delivery_id",
        "file_path",
        "previous_delivery_id",
        f"{classification_sql} AS verdict",
    )
