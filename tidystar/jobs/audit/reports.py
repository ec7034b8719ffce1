"""Load reports built on the audit trail. Runs may be heavily skewed toward a single path or file id."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    expr,
    lag,
    ln,
    size,
    sort_array,
    when,
)

from tidystar.functions.times import seconds_between
from tidystar.operators.joins import join_dimension
from tidystar.operators.ordering import (
    compute_exact_medians,
    with_running_totals,
    with_bounded_window_columns,
)
from tidystar.plans.workspace import materialize

BASELINE_RUNS = 5
MIN_BASELINE_RUNS = 3
ANOMALY_FACTOR = 2


def with_file_column(
    runs: DataFrame, files: DataFrame, column: str, how: str = "left"
) -> DataFrame:
    """Add ``column`` from ``files`` to each run, joining on ``file_id``."""
    return join_dimension(
        runs,
        files.select("file_id", column),
        "file_id",
        how=how,
        spread_by="processing_file_id",
    )


def _run_seconds() -> Column:
    return seconds_between(col("process_start_time"), col("process_end_time"))


def find_paths_to_retry(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Return paths whose latest registration wrote no records, with the reason and attempts since the last success."""
    outcomes = runs.groupBy("file_id").agg(
        expr("bool_or(count_of_processed_records > 0)").alias("wrote"),
        expr("bool_or(initial_count_of_records > 0)").alias("read"),
    )
    reason_sql = """CASE
        WHEN wrote THEN NULL
        WHEN read THEN 'nothing_written'
        WHEN NOT read THEN 'nothing_read'
        ELSE 'no_run' END"""
    failed_paths = materialize(
        files.join(outcomes, "file_id", "left")
        .groupBy("file_name")
        .agg(
            F.max("file_id").alias("latest_id"),
            expr(f"max_by({reason_sql}, file_id)").alias("reason"),
            expr("max(if(wrote, file_id, NULL))").alias("last_good_file_id"),
        )
        .filter("reason IS NOT NULL")
    )
    return (
        join_dimension(
            files, failed_paths, "file_name", how="inner", spread_by="file_id"
        )
        .filter("last_good_file_id IS NULL OR file_id > last_good_file_id")
        .groupBy(
            "file_name",
            col("latest_id").alias("file_id"),
            "reason",
            "last_good_file_id",
        )
        .agg(count("*").alias("failed_attempts"))
    )


def find_unpaired_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Return file registrations with zero or multiple runs, which indicate interrupted or concurrent writers."""
    runs_per_file = runs.groupBy("file_id").agg(
        count("*").alias("run_count"),
        F.min("processing_file_id").alias("first_run_id"),
        F.max("processing_file_id").alias("last_run_id"),
    )
    return (
        files.join(runs_per_file, "file_id", "left")
        .filter("NOT run_count <=> 1")
        .selectExpr(
            "file_id",
            "file_name",
            "file_category_id",
            "if(run_count IS NULL, 'no_run', 'several_runs') AS problem",
            "coalesce(run_count, 0) AS run_count",
            "first_run_id",
            "last_run_id",
        )
    )


def aggregate_daily_volumes(
    runs: DataFrame, files: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate runs, records, bytes and durations by category and day. Duration metrics ignore negative values."""
    keys = ["file_category_id", "run_date"]
    run_metrics = with_file_column(runs, files, "file_category_id").withColumns(
        {
            "run_date": col("process_start_time").cast("date"),
            "seconds": when(
                expr("process_end_time >= process_start_time"), _run_seconds()
            ),
            "bytes": expr(
                r"if(input_file_size RLIKE r'\A[0-9]{1,15}\z', try_cast(input_file_size AS bigint), 0)"
            ),
        }
    )
    totals = run_metrics.groupBy(*keys).agg(
        count("*").alias("run_count"),
        expr("count_if(count_of_processed_records = 0)").alias("empty_runs"),
        F.sum("initial_count_of_records").alias("records_read"),
        F.sum("count_of_processed_records").alias("records_written"),
        F.sum("bytes").alias("bytes_read"),
        F.max("seconds").alias("max_seconds"),
    )
    medians = compute_exact_medians(
        run_metrics, keys, "seconds", "processing_file_id", "median_seconds"
    )
    medians = medians.withColumnsRenamed(
        {"file_category_id": "category", "run_date": "day"}
    )
    report = totals.join(
        medians, expr("file_category_id <=> category AND run_date = day"), "left"
    )
    return join_dimension(
        report, categories.drop("schema_text"), "file_category_id", spread_by="run_date"
    ).select(
        *keys,
        "file_category_name",
        *totals.drop(*keys, "max_seconds").columns,
        "median_seconds",
        "max_seconds",
    )


def overlapping_runs(runs: DataFrame, files: DataFrame) -> DataFrame:
    """For each run that overlaps others, count the overlapping runs in total and on the same path.

    Uses a sweep line to avoid a self-join. A run's overlap count is the number of runs that start before it ends,
    minus those that have ended by its start, minus itself. Both counts are running totals over the sorted start
    and end events. Each path has as many starts as ends, so the totals need no reset between paths.
    """
    valid_runs = with_file_column(
        runs.filter("process_end_time > process_start_time"), files, "file_name"
    )
    scoped_runs = valid_runs.selectExpr(
        "*", "explode(array_distinct(array(NULL, file_name))) AS path"
    )
    events = scoped_runs.selectExpr(
        "processing_file_id",
        "path",
        "stack(2, process_start_time, 1, process_end_time, 0) AS (time, is_start)",
    )
    order_by = ["path", "time", "is_start", "processing_file_id"]
    return (
        with_running_totals(
            events, order_by, {"starts": "is_start", "ends": "1 - is_start"}
        )
        .withColumn("term", expr("if(is_start = 1, -ends, starts - 1)"))
        .groupBy("processing_file_id")
        .agg(
            F.max("path").alias("file_name"),
            expr("sum(if(path IS NULL, term, 0))").alias("overlapping_runs"),
            expr("sum(if(path IS NULL, 0, term))").alias("same_path_runs"),
        )
        .filter("overlapping_runs > 0")
    )


def detect_volume_anomalies(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return runs whose input count is under half, or over twice, the trailing median for their path."""
    count_col = "initial_count_of_records"
    history = with_file_column(
        runs.filter(f"{count_col} > 0"), files, "file_name", "inner"
    )
    history = history.select(
        "processing_file_id", "file_name", count_col, "process_start_time"
    )

    def build_lagged_counts(window: WindowSpec) -> dict[str, Column]:
        lags = (
            lag(count_col, offset).over(window)
            for offset in range(1, BASELINE_RUNS + 1)
        )
        return {"earlier": sort_array(array_compact(array(*lags)))}

    order_by = ["process_start_time", "processing_file_id"]
    median_sql = "(double(get(earlier, int((size(earlier) - 1) / 2))) + get(earlier, int(size(earlier) / 2))) / 2"
    anomaly = when(col(count_col) < col("baseline") / ANOMALY_FACTOR, "drop").when(
        col(count_col) > col("baseline") * ANOMALY_FACTOR, "spike"
    )
    return (
        with_bounded_window_columns(
            history, ["file_name"], order_by, BASELINE_RUNS, build_lagged_counts
        )
        .filter(size("earlier") >= MIN_BASELINE_RUNS)
        .selectExpr(
            "processing_file_id", "file_name", count_col, f"{median_sql} AS baseline"
        )
        .withColumn("anomaly", anomaly)
        .filter("anomaly IS NOT NULL")
    )


def compute_run_slowdowns(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each successful run's slowdown against a per-category power-law fit of duration to record count."""
    is_valid = "initial_count_of_records > 0 AND count_of_processed_records > 0 AND process_end_time > process_start_time"
    samples = with_file_column(
        runs.filter(is_valid), files, "file_category_id", "inner"
    ).select(
        "processing_file_id",
        "file_category_id",
        _run_seconds().alias("run_seconds"),
        ln("initial_count_of_records").alias("log_size"),
    )
    models = samples.groupBy("file_category_id").agg(
        expr(
            "if(min(log_size) = max(log_size), 0D, regr_slope(ln(run_seconds), log_size))"
        ).alias("slope"),
        avg("log_size").alias("mean_log_size"),
        expr("avg(ln(run_seconds))").alias("mean_log_seconds"),
    )
    return (
        join_dimension(
            samples,
            materialize(models),
            "file_category_id",
            how="inner",
            spread_by="processing_file_id",
        )
        .withColumn(
            "expected_seconds",
            expr("exp(mean_log_seconds + slope * (log_size - mean_log_size))"),
        )
        .withColumn("slowdown", col("run_seconds") / col("expected_seconds"))
        .select(
            "processing_file_id",
            "file_category_id",
            "run_seconds",
            "expected_seconds",
            "slowdown",
        )
    )
