"""Cell-level validation of delivered files, using their source headers."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, to_json

from tidystar.functions.convert import DECIMAL_PATTERN, matches_sql
from tidystar.functions.text import (
    sql_literal,
    sql_literals,
    normalize_name_sql,
    missing_to_null_sql,
)
from tidystar.jobs.audit.error_log import log_violations
from tidystar.jobs.audit.trail import Clock, record_runs, with_run_timestamps, utc_now
from tidystar.jobs.inbox import runs
from tidystar.jobs.inbox.parsing import data_records, field_by_header_sql
from tidystar.models.audit import RECORD_ERRORS, RUNS, ErrorCode
from tidystar.models.spec import Field, Table, id_field
from tidystar.operators.columns import with_column_no_inline
from tidystar.operators.joins import join_dimension
from tidystar.operators.ordering import number_rows
from tidystar.plans.concurrency import run_concurrently
from tidystar.plans.workspace import materialize
from tidystar.sources.store import TableStore, Transaction

_RECORD = (id_field("delivery_id"), id_field("record_no"))

CELL_ERRORS = Table(
    "cell_errors",
    (*_RECORD, Field("column_name"), Field("error_code", "int"), Field("cell_value")),
)
QUARANTINED_RECORDS = Table(
    "quarantined_records", (*_RECORD, Field("record", "map<string,string>"))
)


@dataclass(frozen=True)
class CellRule:
    """A rule for the ``header`` column, violated when the SQL predicate ``broken_when`` is true for ``cell_value``.

    A leading ``*`` in ``header`` is a wildcard that matches by suffix. Missing values and absent fields are null.
    """

    header: str
    code: ErrorCode
    broken_when: str

    def applies_sql(self, name: str) -> str:
        if self.header.startswith("*"):
            return f"endswith({name}, {sql_literal(self.header[1:])})"
        return f"{name} = {sql_literal(self.header)}"


def required(header: str) -> CellRule:
    """Build a rule that requires a non-null value."""
    return CellRule(header, ErrorCode.REQUIRED, "cell_value IS NULL")


def number_between(header: str, low: float, high: float) -> tuple[CellRule, CellRule]:
    """Build rules that require non-null values to be decimal numbers between ``low`` and ``high``, inclusive."""
    return (
        CellRule(
            header, ErrorCode.TYPE, f"NOT {matches_sql('cell_value', DECIMAL_PATTERN)}"
        ),
        CellRule(
            header,
            ErrorCode.RANGE,
            f"try_cast(cell_value AS double) NOT BETWEEN {low} AND {high}",
        ),
    )


def one_of(header: str, values: Iterable[str]) -> CellRule:
    """Build a rule that requires non-null values to exactly match one of ``values``."""
    return CellRule(
        header, ErrorCode.ALLOWED_VALUE, f"cell_value NOT IN ({sql_literals(values)})"
    )


ANSWER_RULES = (
    required("Daily Social Media Time (hrs)"),
    *number_between("Age", 0, 99),
    *number_between("*(scale 1-10)", 1, 10),
    one_of("Gender", ("Male", "Female", "Other")),
)


def find_bad_records(files: DataFrame, rules: Sequence[CellRule]) -> DataFrame:
    """Return the full invalid records from readable parsed files, with the first rule violation for each cell."""
    exact_headers = sql_literals(
        rule.header for rule in rules if not rule.header.startswith("*")
    )
    has_rule = " OR ".join(rule.applies_sql("name") for rule in rules)
    files = files.withColumn(
        "checked",
        expr(
            f"filter(array_union(header, array({exact_headers})), name -> {has_rule})"
        ),
    )
    cases = " ".join(
        f"WHEN {rule.applies_sql('name')} AND ({rule.broken_when}) THEN {rule.code:d}"
        for rule in rules
    )
    check_sql = f"cell_value -> struct(name AS column_name, CASE {cases} END AS error_code, cell_value)"
    results_sql = f"transform(checked, name -> transform(array({missing_to_null_sql(field_by_header_sql('name'))}), {check_sql})[0])"
    records = data_records(files, ["delivery_id", "header", "checked"])
    records = with_column_no_inline(
        records,
        "errors",
        expr(f"filter({results_sql}, cell -> cell.error_code IS NOT NULL)"),
    )
    record_sql = f"map_from_entries(transform(array_distinct(header), name -> (name, {field_by_header_sql('name')}))) AS record"
    return records.filter("size(errors) > 0").selectExpr(
        "delivery_id", "record_no", record_sql, "errors"
    )


def _with_error_counts(
    run_rows: DataFrame, errors: DataFrame, quarantine: bool
) -> DataFrame:
    counts = errors.groupBy("delivery_id").agg(
        count_distinct("record_no").alias("count_of_error_records"),
        count("*").alias("count_of_column_errors"),
        count_distinct("column_name", "error_code").alias("count_of_distinct_errors"),
    )
    with_counts = run_rows.join(counts, "delivery_id", "left").fillna(
        0, counts.columns[1:]
    )
    written_count = expr(
        "greatest(count_of_processed_records - count_of_error_records, 0)"
    )
    return (
        with_counts.withColumn("count_of_processed_records", written_count)
        if quarantine
        else with_counts
    )


def run_validated(
    store: TableStore,
    inbox: DataFrame,
    category: str,
    rules: Sequence[CellRule],
    recipe: runs.CleaningSpec | None = None,
    quarantine: bool = False,
    clock: Clock = utc_now,
) -> DataFrame:
    """Clean and validate a category's pending deliveries, log their errors, and audit each run with its counts.

    ``recipe`` defaults to the category's standard cleaning spec. Every readable file is validated, even if it can't
    be cleaned. Invalid records stay in the cleaned output unless ``quarantine`` routes them to the quarantine table.
    All writes commit atomically, so reruns are idempotent. Returns each delivery's status and error counts, joined
    to its rule violations.
    """
    if not rules:
        raise ValueError("there are no rules to validate by")
    inbox = inbox.filter(
        f"{normalize_name_sql('category_name')} = {normalize_name_sql(sql_literal(category))}"
    )
    specs = {category: recipe} if recipe else runs.get_default_cleaning_specs()

    def process_pending(tx: Transaction) -> None:
        start = clock()
        files = runs.validate_deliveries(runs.get_pending_deliveries(tx, inbox), specs)
        record_key = ["delivery_id", "record_no"]
        cleaned = runs.clean_records(files, list(specs.values()))
        invalid, run_rows = run_concurrently(
            tx.spark,
            lambda: materialize(find_bad_records(files, rules)),
            lambda: materialize(runs.build_run_rows(files)),
        )
        invalid = number_rows(
            invalid, record_key, "record_id", tx.latest_id(RECORD_ERRORS)
        )
        errors = invalid.selectExpr(*record_key, "record_id", "inline(errors)")
        outputs = {runs.CLEAN_RECORDS: cleaned, CELL_ERRORS: errors.drop("record_id")}
        if quarantine:
            outputs |= {
                runs.CLEAN_RECORDS: cleaned.join(invalid, record_key, "anti"),
                QUARANTINED_RECORDS: invalid[[*record_key, "record"]],
            }
        tx.append_all(outputs)

        def log_runs_and_record_errors() -> None:
            timestamped_runs = with_run_timestamps(
                _with_error_counts(run_rows, errors, quarantine), start, clock()
            )
            run_ids = record_runs(tx, timestamped_runs, order_by="delivery_id").select(
                "delivery_id", "processing_file_id"
            )
            record_errors = join_dimension(
                invalid, run_ids, "delivery_id", spread_by="record_no"
            )
            tx.append(
                RECORD_ERRORS,
                record_errors.withColumn("record_text", to_json("record"))[
                    RECORD_ERRORS.columns
                ],
            )

        message_sql = f"concat(column_name, ': ', elt(error_code, {sql_literals(code.label for code in ErrorCode)}))"
        violations = errors.withColumn("error_message", expr(message_sql))
        run_concurrently(
            tx.spark, log_runs_and_record_errors, lambda: log_violations(tx, violations)
        )

    store.retrying(process_pending)
    count_exprs = (
        "count_of_error_records AS error_records",
        "count_of_distinct_errors AS distinct_errors",
    )
    run_summaries = (
        store.read(RUNS)
        .join(inbox, "delivery_id", "semi")
        .selectExpr("delivery_id", "run_status", *count_exprs)
    )
    errors = store.read(CELL_ERRORS)
    error_details = join_dimension(
        errors, run_summaries, "delivery_id", how="inner", spread_by="record_no"
    )
    return run_summaries.filter("error_records = 0").unionByName(
        error_details, allowMissingColumns=True
    )
