"""Validation rules for survey responses and a load job that applies them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tidystar.functions.records import record_fingerprint
from tidystar.functions.text import concat_matching_labels
from tidystar.jobs.audit import error_log
from tidystar.jobs.audit.trail import (
    Clock,
    audited,
    get_latest_run_id,
    record_runs,
    with_run_timestamps,
    utc_now,
)
from tidystar.jobs.social.cleaning import CATEGORY, clean_answers
from tidystar.models.audit import FILES, RUNS, SUCCEEDED, TRANSFORM_FAILED
from tidystar.models.social import GENDER_CODES, SOCIAL_SURVEY
from tidystar.models.spec import build_quarantine_table
from tidystar.operators import rules
from tidystar.operators.columns import require_columns
from tidystar.operators.increments import in_batches, note_applied, pending_batches
from tidystar.operators.joins import join_dimension
from tidystar.plans.concurrency import run_concurrently
from tidystar.plans.workspace import materialize
from tidystar.sources import files
from tidystar.sources.csv import SOURCE_FILE, clean_output_path, read_csv, write_csv
from tidystar.sources.store import Snapshot, TableStore, Transaction

SCALES = ("fatigue_level", "tech_savviness_level", "sleep_quality", "isolation_feeling")

ANSWER_RULES = (
    rules.not_missing(SOCIAL_SURVEY.field("daily_social_media_hrs")),
    rules.in_range("age", 0, 99),
    *(rules.in_range(scale, 1, 10) for scale in SCALES),
    rules.one_of("gender", GENDER_CODES),
)

QUARANTINE = build_quarantine_table(SOCIAL_SURVEY)

# Maps each batch metric to its column in the runs table.
_RUN_COLUMNS = {
    "initial_count": "initial_count_of_records",
    "processed_count": "count_of_processed_records",
    "error_records": "count_of_error_records",
    "column_errors": "count_of_column_errors",
    "distinct_errors": "count_of_distinct_errors",
    "distinct_records": "count_of_distinct_records",
}


def validate_responses(answers: DataFrame) -> DataFrame:
    """Add ``error_count`` and ``broken_rules``, a list of columns and error codes such as ``age:4,gender:5``."""
    violations = concat_matching_labels(
        {f"{rule.column}:{rule.code:d}": rule.broken_when for rule in ANSWER_RULES}
    )
    return answers.withColumns(
        {"error_count": rules.violation_count(ANSWER_RULES), "broken_rules": violations}
    )


def log_invalid_responses(store: TableStore, answers: DataFrame) -> DataFrame:
    """Append the full text of each invalid response to the record error log under a single new run ID."""
    with store.transaction() as tx:
        bad_records_df, run_id = run_concurrently(
            store.spark,
            lambda: error_log.assign_bad_record_ids(tx, answers, ANSWER_RULES),
            lambda: get_latest_run_id(tx) + 1,
        )
        bad_records_df = bad_records_df.withColumn(
            "processing_file_id", lit(run_id).cast("bigint")
        )
        return error_log.log_record_errors(
            tx, bad_records_df, SOCIAL_SURVEY.data_columns
        )


def log_rule_violations(store: TableStore, answers: DataFrame) -> DataFrame:
    """Append one column error per rule violation, assigning the next available record IDs to invalid responses."""
    rule_inputs_df = answers.select("row_id", *(rule.column for rule in ANSWER_RULES))
    with store.transaction() as tx:
        return error_log.log_column_errors(
            tx,
            error_log.assign_bad_record_ids(tx, rule_inputs_df, ANSWER_RULES),
            ANSWER_RULES,
        )


def compute_batch_counts(answers: DataFrame, quarantine: bool = True) -> DataFrame:
    """Count input, processed, invalid and distinct rows per batch, plus violations and distinct rules violated."""
    rule_count_exprs = [f"count_if({rule.broken_when})" for rule in ANSWER_RULES]
    invalid_count = count_if(rules.violates_any(ANSWER_RULES))
    return answers.groupBy("batch_date").agg(
        count("*").alias("initial_count"),
        (count("*") - invalid_count if quarantine else count("*")).alias(
            "processed_count"
        ),
        invalid_count.alias("error_records"),
        F.expr(" + ".join(rule_count_exprs)).alias("column_errors"),
        F.expr(" + ".join(f"least({expr}, 1)" for expr in rule_count_exprs)).alias(
            "distinct_errors"
        ),
        count_distinct(*record_fingerprint(SOCIAL_SURVEY.data_columns)).alias(
            "distinct_records"
        ),
    )


def _build_audit_runs(counts_df: DataFrame, answers: DataFrame) -> DataFrame:
    """Build one successful run record per batch, taking input size and arrival time from its source files."""
    file_stats_df = (
        answers.select("batch_date", SOURCE_FILE)
        .distinct()
        .groupBy("batch_date")
        .agg(
            F.sum(f"{SOURCE_FILE}.bytes").alias("input_file_size"),
            F.max(files.modified_at(SOURCE_FILE)).alias("time_of_arrival"),
        )
    )
    runs_df = counts_df.withColumnsRenamed(_RUN_COLUMNS).join(
        file_stats_df, "batch_date"
    )
    return runs_df.withColumn("run_status", lit(SUCCEEDED))


def _write_clean(answers: DataFrame, source: str) -> None:
    clean_df = clean_answers(answers).withColumn("batch", col("batch_date"))
    write_csv(clean_df, clean_output_path(source), partition_by="batch")


def _log_runs_and_errors(
    tx: Transaction, runs_df: DataFrame, bad_records_df: DataFrame
) -> None:
    def log_runs_and_record_errors() -> None:
        run_ids_df = materialize(
            record_runs(tx, runs_df, order_by="batch_date").select(
                "batch_date", "processing_file_id"
            )
        )
        record_errors_df = join_dimension(
            bad_records_df, run_ids_df, "batch_date", spread_by="row_id"
        )
        error_log.log_record_errors(tx, record_errors_df, SOCIAL_SURVEY.data_columns)

    run_concurrently(
        tx.spark,
        log_runs_and_record_errors,
        lambda: error_log.log_column_errors(tx, bad_records_df, ANSWER_RULES),
    )


def get_loaded_batch_counts(snapshot: Snapshot, source: str) -> DataFrame:
    """Return the per-batch counts in the audit trail for ``source``, which must be an absolute path."""
    source_files_df = snapshot.read(FILES).filter(col("file_name") == source)
    runs_df = (
        snapshot.read(RUNS)
        .filter("batch_date IS NOT NULL")
        .join(source_files_df, "file_id", "semi")
    )
    return runs_df.select(
        "batch_date",
        *(col(column).alias(name) for name, column in _RUN_COLUMNS.items()),
    )


def load_validated(
    spark: SparkSession,
    source: str,
    store: TableStore,
    category: str = CATEGORY,
    quarantine: bool = True,
    clock: Clock = utc_now,
) -> DataFrame:
    """Clean and validate a raw CSV input, recording one run per batch, and return per-batch counts.

    Valid rows are written to the clean output, partitioned by batch. Invalid rows are logged at record and column
    level, and are either quarantined or written with the valid rows. All new batches share each scan of the data,
    and their errors and runs are committed in one transaction. A restart skips completed batches and overwrites
    the partitions of the rest.
    """
    source = files.to_absolute_path(spark, str(source))
    job = f"validate:{source}"
    with audited(
        store, source, category, clock, only_failure=True
    ) as attempt, store.transaction() as tx:
        raw_df = read_csv(spark, source, SOCIAL_SURVEY.types, add=[SOURCE_FILE])
        require_columns(raw_df, SOCIAL_SURVEY.columns)
        if tx.progress(job):
            raw_df = raw_df.filter(
                in_batches(
                    pending_batches(tx, job, raw_df.select(*SOCIAL_SURVEY.columns))
                )
            )
        staged_df = materialize(raw_df.select(*SOCIAL_SURVEY.columns, SOURCE_FILE))
        batches = pending_batches(tx, job, staged_df.drop(SOURCE_FILE))
        attempt.run_status = TRANSFORM_FAILED
        attempt.initial_count_of_records = sum(batch.rows for batch in batches.values())
        if batches:
            responses_df = staged_df.filter(in_batches(batches)).drop(SOURCE_FILE)
            accepted_df, quarantined_df = rules.split_valid_invalid(
                responses_df, ANSWER_RULES if quarantine else ()
            )
            runs_df, bad_records_df, *_ = run_concurrently(
                spark,
                lambda: materialize(
                    _build_audit_runs(
                        compute_batch_counts(responses_df, quarantine), staged_df
                    )
                ),
                lambda: error_log.assign_bad_record_ids(tx, responses_df, ANSWER_RULES),
                lambda: _write_clean(accepted_df, source),
                lambda: tx.append(QUARANTINE, quarantined_df),
            )
            runs_df = runs_df.withColumns(
                {"file_name": lit(source), "category_name": lit(category)}
            )
            _log_runs_and_errors(
                tx,
                with_run_timestamps(runs_df, attempt.process_start_time, clock()),
                bad_records_df,
            )
            note_applied(tx, job, batches)
    return get_loaded_batch_counts(store.snapshot(), source)
