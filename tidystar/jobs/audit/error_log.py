"""Log and analyze each run's bad records and their column-level errors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, desc, try_element_at

from tidystar.functions.json_text import parse_json_object, json_string, record_json
from tidystar.models.audit import COLUMN_ERRORS, MESSAGES, RECORD_ERRORS, RUNS
from tidystar.operators.columns import with_column_no_inline
from tidystar.operators.dimensions import attach_name_ids, insert_missing_names
from tidystar.operators.joins import join_dimension
from tidystar.operators.ordering import number_rows
from tidystar.operators.ranking import top_per_key
from tidystar.operators.rules import Rule, violates_any, violations
from tidystar.sources.store import Snapshot, TableStore, Transaction


def assign_bad_record_ids(
    snapshot: Snapshot, df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return rows that violate a rule, assigning ``record_id`` in ``row_id`` order after the latest stored id."""
    return number_rows(
        df.filter(violates_any(rules)),
        ["row_id"],
        "record_id",
        snapshot.latest_id(RECORD_ERRORS),
    )


def log_record_errors(
    tx: Transaction, bad_records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Append the ``columns`` of numbered bad records as JSON, each under its ``processing_file_id``."""
    record_errors = bad_records.select(
        "row_id",
        "record_id",
        "processing_file_id",
        record_json(columns).alias("record_text"),
    )
    tx.append(RECORD_ERRORS, record_errors.drop("row_id"))
    return record_errors


def log_column_errors(
    tx: Transaction, bad_records: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Log one column error per ``record_id`` and violated rule. New messages are added to the message table."""
    column_errors = log_violations(
        tx, violations(bad_records, rules, keep=["row_id", "record_id"])
    )
    return column_errors.select(
        "row_id", "column_name", "record_id", "error_code", "error_id", "error_message"
    )


def log_violations(tx: Transaction, rule_violations: DataFrame) -> DataFrame:
    """Resolve each violation's ``error_message`` to an ``error_id``, then append and return the column errors."""
    insert_missing_names(
        tx, MESSAGES, rule_violations, "error_message", order_by="error_message"
    )
    column_errors = attach_name_ids(
        rule_violations, "error_message", tx.read(MESSAGES), spread_by="record_id"
    )
    tx.append(COLUMN_ERRORS, column_errors.select(*COLUMN_ERRORS.columns))
    return column_errors


def update_error_counts(store: TableStore) -> DataFrame:
    """Recompute each run's bad record and distinct error counts from the log, and return them with its error rate."""
    with store.transaction() as tx:
        records = tx.read(RECORD_ERRORS).select("record_id", "processing_file_id")
        bad_record_counts = records.groupBy("processing_file_id").agg(
            count("*").alias("count_of_error_records")
        )
        errors = tx.read(COLUMN_ERRORS).select("record_id", "error_id").distinct()
        distinct_error_counts = (
            join_dimension(
                errors, records, "record_id", how="inner", spread_by="error_id"
            )
            .groupBy("processing_file_id")
            .agg(count_distinct("error_id").alias("count_of_distinct_errors"))
        )
        count_cols = ["count_of_error_records", "count_of_distinct_errors"]
        runs = (
            tx.read(RUNS)
            .drop(*count_cols)
            .join(bad_record_counts, "processing_file_id", "left")
        )
        tx.replace(
            RUNS,
            runs.join(distinct_error_counts, "processing_file_id", "left").fillna(
                0, count_cols
            ),
        )
    error_rate = "if(initial_count_of_records > 0, count_of_error_records / initial_count_of_records, NULL)"
    return store.read(RUNS).selectExpr(
        "processing_file_id", *count_cols, f"{error_rate} AS error_rate"
    )


def trace_errors(
    column_errors: DataFrame,
    record_errors: DataFrame,
    messages: DataFrame,
    runs: DataFrame,
    files: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Join each distinct column error to its message, run, file and category.

    Errors with no matching record or run come from incomplete runs and are dropped. Errors with no matching
    message, file or category are kept.
    """
    files = join_dimension(
        files, categories.drop("schema_text"), "file_category_id", spread_by="file_id"
    )
    runs = join_dimension(runs, files, "file_id", spread_by="processing_file_id")
    run_metadata = runs.select(
        "processing_file_id", "process_start_time", "file_name", "file_category_name"
    )
    records = record_errors.drop("record_text")
    records = join_dimension(
        records, run_metadata, "processing_file_id", how="inner", spread_by="record_id"
    )
    skew_options = {"spread_by": column_errors.columns, "skewed_like": column_errors}
    errors = join_dimension(
        column_errors.distinct(), messages, "error_id", **skew_options
    )
    return join_dimension(errors, records, "record_id", how="inner", **skew_options)


def rank_bad_values(
    column_errors: DataFrame, record_errors: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the most frequent invalid values per column and error code, extracted from the logged record JSON."""
    errors = column_errors.select("record_id", "column_name", "error_code").distinct()
    errors_with_json = join_dimension(
        errors, record_errors, "record_id", how="inner", spread_by=errors.columns
    )
    bad_value = json_string(
        try_element_at(parse_json_object("record_text"), "column_name")
    )
    value_counts = (
        with_column_no_inline(errors_with_json, "bad_value", bad_value)
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "error_code", "bad_value")
        .agg(count("*").alias("record_count"))
    )
    sort_order = [desc("record_count"), "bad_value"]
    ranked = top_per_key(
        value_counts, ["column_name", "error_code"], sort_order, top_n, "value_rank"
    )
    return ranked.select(
        "column_name", "error_code", "value_rank", "bad_value", "record_count"
    )
