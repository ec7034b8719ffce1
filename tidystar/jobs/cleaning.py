"""Cleaning job shared by all datasets: read a raw CSV, transform it, write the clean file and audit the run."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidystar.functions.records import record_fingerprint
from tidystar.jobs.audit.trail import Clock, Run, audited, utc_now
from tidystar.models.audit import TRANSFORM_FAILED
from tidystar.sources import files
from tidystar.sources.csv import (
    clean_output_path,
    infer_csv_types,
    read_csv,
    read_csv_output,
    write_csv,
)
from tidystar.sources.store import TableStore

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


@contextmanager
def audited_input(
    audit: TableStore,
    source: str,
    category: str,
    types: Mapping[str, str] | None,
    clock: Clock = utc_now,
    add: Sequence[str] = (),
    infer_types: bool = False,
) -> Iterator[tuple[DataFrame, Run]]:
    """Open a CSV input for an audited run. The ``with`` block processes the data and sets the run's counts.

    Spark evaluates lazily, so an exception in the block may come from either the read or the transform. The input
    is then counted separately: if that succeeds, the run is marked as a transform failure and keeps the input count.
    """
    with audited(audit, source, category, clock) as run:
        listing = files.describe(audit.spark, source)
        run.input_file_size = listing.total_bytes
        run.time_of_arrival = listing.modified_at or run.time_of_arrival
        if infer_types:
            types = {**infer_csv_types(audit.spark, source), **(types or {})}
        raw_df = read_csv(audit.spark, source, types, add, listing)
        try:
            yield raw_df, run
        except Exception:
            try:
                run.initial_count_of_records = (
                    run.initial_count_of_records or raw_df.count()
                )
                run.run_status = TRANSFORM_FAILED
            except Exception:
                logger.warning("%s is not readable", source)
            raise


def clean_file(
    spark: SparkSession,
    source: str,
    category: str,
    audit: TableStore,
    schema: StructType | Mapping[str, str] | None = None,
    transform: Transform | None = None,
    *,
    keeps_rows: bool = False,
    infer_types: bool = False,
    count_distinct: bool = False,
    clock: Clock = utc_now,
) -> DataFrame:
    """Clean ``X/raw/f.csv`` into ``X/clean/processed_f.csv`` and return the output as a DataFrame.

    ``source`` is a file or directory, ``schema`` maps column names to types, and ``transform`` is applied to the
    whole DataFrame; if omitted, rows pass through unchanged. ``keeps_rows`` declares one output row per input row,
    which saves a pass to count the input. ``infer_types`` infers types for columns not in ``schema``, and
    ``count_distinct`` audits the number of distinct input records; each costs an extra pass.

    Every call adds a file row and a run row to ``audit``, even on failure. A rerun overwrites the output, but
    only after a dry run confirms that the transform succeeds on the new input.
    """
    source = files.to_absolute_path(spark, str(source))
    output_path = clean_output_path(source)
    if isinstance(schema, StructType):
        schema = {field.name: field.dataType.simpleString() for field in schema}
    with audited_input(
        audit, source, category, schema, clock, infer_types=infer_types
    ) as (raw_df, run):
        if count_distinct:
            run.count_of_distinct_records = (
                raw_df.select(*record_fingerprint(raw_df.columns)).distinct().count()
            )
        preserves_row_count = keeps_rows or transform is None
        if not preserves_row_count:
            run.initial_count_of_records = raw_df.count()
        cleaned_df = transform(raw_df) if transform else raw_df
        if files.is_write_complete(spark, output_path):
            cleaned_df.write.save(format="noop", mode="append")
        run.count_of_processed_records = write_csv(cleaned_df, output_path)
        if preserves_row_count:
            run.initial_count_of_records = run.count_of_processed_records
    return read_csv_output(spark, output_path, cleaned_df.dtypes)
