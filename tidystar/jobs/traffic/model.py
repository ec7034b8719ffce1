"""Load, merge and delete collision reports in the normalized eight-table traffic model.

A case's *current* rows belong to its latest revision, and its *primary* report is the one with the highest
``row_id``. The collision and its five one-to-one children come from the primary report; parties and violations
are deduplicated across all current rows. No child row is created if all of its source columns are null.

Only collisions get sequential ids. A one-to-one child reuses its collision's id, and a party or violation uses
the ``row_id`` of its first report: both are unique and stable, and neither requires a sort.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, year

from tidystar.functions.convert import convert
from tidystar.functions.geo import point_wkt
from tidystar.functions.text import any_not_null, concat_matching_labels
from tidystar.functions.times import timestamp_ntz_lit, time_of_day, weekday_name
from tidystar.models.audit import LOAD_LOG
from tidystar.models.spec import INGESTION_ORDER, Table, build_quarantine_table
from tidystar.models.traffic import (
    COLLISION,
    ONE_TO_ONE_TABLES,
    TYPE_OVERRIDES,
    INVOLVED_PARTIES,
    ONE_TO_MANY_TABLES,
    CHILD_TABLE_COLUMNS,
    TRAFFIC_CRASHES,
    TRAFFIC_MODEL,
    VIOLATIONS,
)
from tidystar.operators import rules
from tidystar.operators.columns import conform_to_schema, union_all
from tidystar.operators.constraints import verify_keys
from tidystar.operators.deletes import delete_rows, build_deletion_report
from tidystar.operators.increments import apply_batches, merge_versions
from tidystar.operators.joins import join_many_to_many, join_dimension
from tidystar.operators.ordering import fill_missing_ids, number_rows
from tidystar.operators.ranking import latest_per_key
from tidystar.plans.concurrency import run_concurrently
from tidystar.plans.workspace import materialize
from tidystar.sources.store import Snapshot, TableStore, Transaction

MERGE_JOB = "merge_collision_reports"

QUARANTINE = build_quarantine_table(TRAFFIC_CRASHES)

VERSION_COLUMNS = ("data_updated_at", "row_id")

_CASE_ID_RULES = (rules.not_null("case_id"),)
_CONVERSION_RULES = rules.conversion_rules(TYPE_OVERRIDES)


def conform_reports(reports: DataFrame) -> DataFrame:
    """Cast the manually entered columns. A column that fails to cast is set to null and listed in ``failed_columns``."""
    failed_columns = concat_matching_labels(
        {rule.column: rule.broken_when for rule in _CONVERSION_RULES}
    )
    converted_columns = {
        name: convert(name, data_type) for name, data_type in TYPE_OVERRIDES.items()
    }
    return reports.withColumns({**converted_columns, "failed_columns": failed_columns})


def get_primary_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each case, breaking ties by highest ``row_id``."""
    return latest_per_key(
        reports.filter("case_id IS NOT NULL"), ["case_id"], VERSION_COLUMNS
    )


def current_rows(
    reports: DataFrame, primary_reports: DataFrame, *primary_columns: str
) -> DataFrame:
    """Return the reports in the same revision as their case's primary report, with its ``primary_columns`` added."""
    revisions = primary_reports.select("case_id", "data_updated_at", *primary_columns)
    return join_dimension(
        reports,
        revisions,
        ["case_id", "data_updated_at"],
        how="inner",
        null_safe=True,
        spread_by="row_id",
    )


def _build_collisions(primary_reports: DataFrame) -> DataFrame:
    timestamp = col("_time")
    return primary_reports.withColumn(
        "_time", convert("collision_datetime", "timestamp_ntz")
    ).withColumns(
        {
            "collision_date": timestamp.cast("date"),
            "collision_time": time_of_day(timestamp),
            "accident_year": year(timestamp),
            "day_of_week": weekday_name(timestamp),
            "point_wkt": point_wkt("tb_latitude", "tb_longitude"),
            "revised_at": col("data_updated_at"),
            "lead_row_id": col("row_id"),
        }
    )


def _build_detail_rows(primary_reports: DataFrame, table: Table) -> DataFrame:
    return primary_reports.filter(
        any_not_null(CHILD_TABLE_COLUMNS[table.name])
    ).withColumn(table.primary_key[0], col("collision_id"))


def _stage_current_sections(
    reports: DataFrame, primary_reports: DataFrame
) -> DataFrame:
    """Materialize the party and violation columns of the current rows so that both tables reuse one join."""
    child_columns = (
        name for table in ONE_TO_MANY_TABLES for name in CHILD_TABLE_COLUMNS[table.name]
    )
    return materialize(
        current_rows(reports, primary_reports, "collision_id").select(
            "collision_id", "row_id", *child_columns
        )
    )


def _build_child_rows(current_reports: DataFrame, table: Table) -> DataFrame:
    child_columns = CHILD_TABLE_COLUMNS[table.name]
    df = current_reports.filter(any_not_null(child_columns)).groupBy(
        "collision_id", *child_columns
    )
    df = df.agg(F.min("row_id").alias(table.primary_key[0]))
    return (
        df.withColumn("party_at_fault_text", col("party_at_fault"))
        if table is INVOLVED_PARTIES
        else df
    )


def build_model_tables(
    reports: DataFrame, primary_reports: DataFrame, convert_text: bool = True
) -> dict[Table, DataFrame]:
    """Normalize the reports into the eight model tables. ``primary_reports`` must include ``collision_id``."""
    current_reports = _stage_current_sections(reports, primary_reports)
    tables = {
        COLLISION: _build_collisions(primary_reports),
        **{
            table: _build_detail_rows(primary_reports, table)
            for table in ONE_TO_ONE_TABLES
        },
        **{
            table: _build_child_rows(current_reports, table)
            for table in ONE_TO_MANY_TABLES
        },
    }
    return {
        table: conform_to_schema(df, table, convert_text)
        for table, df in tables.items()
    }


def load_traffic_model(store: TableStore, reports: DataFrame) -> None:
    """Overwrite the eight tables, validating key constraints before the commit. Ids are deterministic across reruns.

    Reports without a ``case_id`` are quarantined. Length violations and conversion failures are only logged.
    """
    valid_reports, invalid_reports = rules.split_valid_invalid(reports, _CASE_ID_RULES)
    primary_reports = merge_versions(
        valid_reports.withColumn("first_row", col("row_id")),
        "case_id",
        VERSION_COLUMNS,
        {"first_row": F.min},
    )
    rule_violations = rules.violations(
        valid_reports,
        [*rules.width_rules(TRAFFIC_CRASHES.fields), *_CONVERSION_RULES],
        ["row_id"],
    )
    with store.transaction() as tx:
        run_concurrently(
            store.spark,
            lambda: tx.replace_all(
                build_model_tables(
                    valid_reports,
                    number_rows(primary_reports, ["first_row"], "collision_id"),
                )
            ),
            lambda: tx.replace_all(
                {QUARANTINE: invalid_reports, LOAD_LOG: rule_violations}
            ),
        )
        verify_keys(tx, TRAFFIC_MODEL)


def collisions_with_child_counts(snapshot: Snapshot) -> DataFrame:
    """Return the stored collisions with their party, violation and one-to-one child row counts."""
    tables_by_kind = {
        "party_rows": [INVOLVED_PARTIES],
        "violation_rows": [VIOLATIONS],
        "detail_rows": ONE_TO_ONE_TABLES,
    }
    children = union_all(
        snapshot.read(table).selectExpr("collision_id", f"'{kind}' AS kind")
        for kind in tables_by_kind
        for table in tables_by_kind[kind]
    )
    child_counts = children.groupBy("collision_id").agg(
        *(expr(f"count_if(kind = '{kind}') AS {kind}") for kind in tables_by_kind)
    )
    collisions = (
        snapshot.read(COLLISION)
        .join(child_counts, "collision_id", "left")
        .fillna(0, list(tables_by_kind))
    )
    return collisions.select(
        "case_id", *collisions.drop("case_id", "revised_at", "lead_row_id").columns
    )


def _classify_case_changes(tx: Transaction, reports: DataFrame) -> DataFrame:
    """Return the primary report of each new or updated case, with its ``collision_id`` and change flags."""
    incoming = reports.withColumn("arrival", struct(*INGESTION_ORDER))
    existing = tx.read(COLLISION).select(
        "case_id", "collision_id", "revised_at", "lead_row_id"
    )
    changed_cases = (
        merge_versions(incoming, "case_id", VERSION_COLUMNS, {"arrival": F.min})
        .join(existing, "case_id", "left")
        .filter("revised_at IS NULL OR data_updated_at >= revised_at")
        .withColumn(
            "is_new_revision",
            expr("collision_id IS NULL OR NOT data_updated_at <=> revised_at"),
        )
        .withColumn("takes_lead", expr("is_new_revision OR row_id > lead_row_id"))
    )
    return fill_missing_ids(
        changed_cases, "collision_id", ["arrival"], tx.latest_id(COLLISION)
    )


def _merge(tx: Transaction, reports: DataFrame) -> None:
    valid_reports, invalid_reports = rules.split_valid_invalid(reports, _CASE_ID_RULES)
    changed_cases, _ = run_concurrently(
        tx.spark,
        lambda: _classify_case_changes(tx, valid_reports),
        lambda: tx.append(QUARANTINE, invalid_reports),
    )
    primary_reports = changed_cases.filter("takes_lead")
    current_reports = _stage_current_sections(valid_reports, changed_cases)

    def upsert(table: Table) -> None:
        tx.delete(table, primary_reports.select("collision_id"))
        tx.append(
            table,
            conform_to_schema(
                (
                    _build_collisions(primary_reports)
                    if table is COLLISION
                    else _build_detail_rows(primary_reports, table)
                ),
                table,
            ),
        )

    def merge_child_rows(table: Table) -> None:
        tx.delete(table, changed_cases.filter("is_new_revision").select("collision_id"))
        same_revision_ids = changed_cases.filter("NOT is_new_revision").select(
            "collision_id"
        )
        existing = join_dimension(
            tx.read(table),
            same_revision_ids,
            "collision_id",
            how="semi",
            spread_by=table.primary_key,
        )
        existing = existing.drop(*table.primary_key)
        incoming = conform_to_schema(_build_child_rows(current_reports, table), table)
        tx.append(
            table,
            join_dimension(
                incoming,
                existing,
                existing.columns,
                how="anti",
                null_safe=True,
                spread_by=None,
            ),
        )

    upserts = (partial(upsert, table) for table in (COLLISION, *ONE_TO_ONE_TABLES))
    run_concurrently(
        tx.spark,
        *(partial(merge_child_rows, table) for table in ONE_TO_MANY_TABLES),
        *upserts,
    )


def merge_revisions(store: TableStore, reports: DataFrame, increments: int = 1) -> None:
    """Merge new batches: a newer revision replaces a case, the same revision adds rows, and a stale one is ignored."""
    apply_batches(store, MERGE_JOB, reports, _merge, increments)


def get_reported_parties(snapshot: Snapshot) -> DataFrame:
    """Return the stored parties with their raw ``party_at_fault`` text, case id and revision timestamp."""
    cases = snapshot.read(COLLISION).selectExpr(
        "collision_id", "case_id", "revised_at AS data_updated_at"
    )
    parties = snapshot.read(INVOLVED_PARTIES).withColumn(
        "party_at_fault", col("party_at_fault_text")
    )
    joined = join_dimension(
        parties, cases, "collision_id", how="inner", spread_by="party_id"
    )
    return joined.select(*cases.columns, *CHILD_TABLE_COLUMNS[INVOLVED_PARTIES.name])


def delete_collisions(store: TableStore, before: datetime) -> DataFrame:
    """Cascade-delete collisions earlier than ``before`` in one transaction and return per-table row counts."""
    initial_snapshot = store.snapshot()
    with store.transaction() as tx:
        expired_collisions = tx.read(COLLISION).filter(
            col("collision_datetime") < timestamp_ntz_lit(before)
        )
        delete_rows(
            tx, TRAFFIC_MODEL, COLLISION, expired_collisions.select("collision_id")
        )
    return build_deletion_report(
        initial_snapshot, store.snapshot(), TRAFFIC_MODEL.tables
    )


def flatten(tables: dict[Table, DataFrame]) -> DataFrame:
    """Denormalize the eight tables into the source columns, with one row per (collision, party, violation).

    Parties and violations are padded with a null row for each collision that has none, so they can be inner
    joined. An inner join can be split on whichever side is skewed for a given collision.
    """
    collisions = tables[COLLISION]

    def pad_missing_children(table: Table) -> DataFrame:
        present_ids = tables[table].select("collision_id").distinct()
        missing_ids = collisions.select("collision_id").join(
            present_ids, "collision_id", "anti"
        )
        return materialize(
            tables[table].unionByName(missing_ids, allowMissingColumns=True)
        )

    parties, violations = run_concurrently(
        collisions.sparkSession,
        *(partial(pad_missing_children, table) for table in ONE_TO_MANY_TABLES),
    )
    pairs = join_many_to_many(
        parties, violations, "collision_id", "party_id", "violation_id"
    )
    collision_details = reduce(
        lambda joined, table: joined.join(tables[table], "collision_id", "left"),
        ONE_TO_ONE_TABLES,
        collisions,
    )
    flattened = join_dimension(
        pairs,
        collision_details,
        "collision_id",
        how="inner",
        spread_by=["party_id", "violation_id"],
    )
    return flattened.select(*TRAFFIC_CRASHES.data_columns)
