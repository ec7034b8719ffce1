"""Record files and runs in the audit trail. A run's category, file row and run row are committed atomically."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidystar.functions.text import sql_literal, normalize_name_sql
from tidystar.functions.times import timestamp_ntz_lit
from tidystar.models.audit import (
    CATEGORIES,
    FILES,
    READ_FAILED,
    RECORD_ERRORS,
    RUNS,
    SUCCEEDED,
)
from tidystar.operators.columns import conform_to_schema
from tidystar.operators.dimensions import attach_name_ids, insert_missing_names
from tidystar.operators.ordering import number_rows
from tidystar.plans.concurrency import run_concurrently
from tidystar.sources.store import Snapshot, TableStore, Transaction
from tidystar.sources.tables import create_dataframe

logger = logging.getLogger(__name__)

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. This is the audit trail's default clock."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def with_run_timestamps(runs: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Add the shared start and end timestamps to runs processed in one batch."""
    return runs.withColumns(
        {
            "process_start_time": timestamp_ntz_lit(start),
            "process_end_time": timestamp_ntz_lit(end),
        }
    )


@dataclass
class Run:
    """Audit metadata for one run over one input, updated by the job as it progresses."""

    category_name: str
    file_name: str
    time_of_arrival: datetime
    process_start_time: datetime
    process_end_time: datetime | None = None
    input_file_size: int = 0
    initial_count_of_records: int = 0
    count_of_processed_records: int = 0
    count_of_error_records: int = 0
    count_of_distinct_errors: int = 0
    count_of_distinct_records: int | None = None
    run_status: str = READ_FAILED


def get_latest_run_id(snapshot: Snapshot) -> int:
    """Return the highest run id in use, including in error records so that a crashed run's id is not reused."""
    return max(
        snapshot.latest_id(RUNS),
        snapshot.latest_id(RECORD_ERRORS, "processing_file_id"),
    )


def _lookup_category_id(snapshot: Snapshot, name: str) -> int | None:
    if snapshot.is_unwritten(CATEGORIES):
        return None
    matches = snapshot.read(CATEGORIES).filter(
        f"{normalize_name_sql('file_category_name')} = {normalize_name_sql(sql_literal(name))}"
    )
    return matches.agg(F.min("file_category_id")).first()[0]


def record_run(tx: Transaction, run: Run) -> None:
    """Append one run with its file row, creating its category if it is new."""
    category_id, file_id, run_id = run_concurrently(
        tx.spark,
        lambda: _lookup_category_id(tx, run.category_name),
        lambda: tx.latest_id(FILES) + 1,
        lambda: get_latest_run_id(tx) + 1,
    )
    is_new_category = category_id is None
    row = asdict(run) | {
        "file_category_id": (
            tx.latest_id(CATEGORIES) + 1 if is_new_category else category_id
        ),
        "file_category_name": run.category_name,
        "file_id": file_id,
        "processing_file_id": run_id,
    }
    tables = (CATEGORIES, FILES, RUNS) if is_new_category else (FILES, RUNS)
    tx.append_all({table: create_dataframe(tx.spark, table, [row]) for table in tables})


@contextmanager
def audited(
    store: TableStore,
    file_name: str,
    category: str,
    clock: Clock = utc_now,
    only_failure: bool = False,
) -> Iterator[Run]:
    """Record the ``with`` block as a run, whether it succeeds or raises.

    A failed run is recorded with its partial counts and the original exception is re-raised, even if the audit
    write also fails. Set ``only_failure`` for jobs that record their own runs on success.
    """
    start = clock()
    run = Run(category, file_name, time_of_arrival=start, process_start_time=start)

    def finalize_run() -> None:
        run.process_end_time = clock()
        logger.info("%s", run)
        store.retrying(lambda tx: record_run(tx, run))

    try:
        yield run
    except BaseException:
        try:
            finalize_run()
        except Exception:
            logger.exception("the failed run over %s could not be audited", file_name)
        raise
    if not only_failure:
        run.run_status = SUCCEEDED
        finalize_run()


def register_files(
    tx: Transaction, incoming_files: DataFrame, order_by: str
) -> DataFrame:
    """Append a file row for each ``(category_name, file_name)``, even if the path is already registered.

    Missing categories are created first. Ids continue from the highest stored id, ordered by the unique column
    ``order_by``. Returns ``incoming_files`` with ``file_id`` and ``file_category_id``.
    """
    files_with_ids = number_rows(
        incoming_files, [order_by], "file_id", after=tx.latest_id(FILES)
    )
    insert_missing_names(tx, CATEGORIES, files_with_ids, "category_name", "file_id")
    registered_files = attach_name_ids(
        files_with_ids, "category_name", tx.read(CATEGORIES), spread_by="file_id"
    )
    tx.append(FILES, registered_files.select(*FILES.columns))
    return registered_files


def record_runs(tx: Transaction, runs: DataFrame, order_by: str) -> DataFrame:
    """Bulk-append runs with their file rows. ``runs`` has the fields of :class:`Run`; error counts default to 0.

    Returns ``runs`` with their ``processing_file_id``.
    """
    max_run_id, max_file_id = run_concurrently(
        tx.spark, lambda: get_latest_run_id(tx), lambda: tx.latest_id(FILES)
    )
    registered_files = register_files(tx, runs, order_by)
    missing_cols = {"count_of_error_records", "count_of_distinct_errors"}.difference(
        runs.columns
    )
    recorded_runs = registered_files.withColumns(
        {
            "processing_file_id": col("file_id") + (max_run_id - max_file_id),
            **dict.fromkeys(missing_cols, lit(0)),
        }
    )
    tx.append(RUNS, conform_to_schema(recorded_runs, RUNS))
    return recorded_runs
