"""Entry points that run the inbox jobs on a data directory. Jobs that modify tables use a scratch copy."""

from pyspark.sql import DataFrame, SparkSession

from tidystar.jobs.inbox import inferred, loading, parsing, runs, schemas, validation
from tidystar.jobs.social.cleaning import CATEGORY
from tidystar.models.audit import AUDIT_MODEL, CATEGORIES, FILES, RUNS
from tidystar.models.inbox import INBOX_FILES
from tidystar.sources.store import TableStore
from tidystar.sources.tables import load, load_all


def csv_cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readable files as a single table of cells, regardless of their schemas."""
    return parsing.scan_cells(load(spark, data_dir, INBOX_FILES))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each readable file's column types from all of its values."""
    return parsing.infer_types(load(spark, data_dir, INBOX_FILES))


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return records whose structure doesn't match their header, so that senders can fix them."""
    malformed = parsing.quarantine_malformed_records(
        TableStore.scratch(spark), load(spark, data_dir, INBOX_FILES)
    )
    return malformed.drop("file_path", "record_text")


def category_schema_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and register a schema for each category that has none."""
    return schemas.register_schemas(
        TableStore.copy_of(spark, data_dir, CATEGORIES),
        load(spark, data_dir, INBOX_FILES),
    )


def category_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's missing and added columns relative to its category's schema."""
    return schemas.detect_schema_drift(
        *load_all(spark, data_dir, INBOX_FILES, CATEGORIES)
    )


def category_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed table per category, and return the values that are invalid for their column type."""
    return schemas.read_by_schema(
        TableStore.scratch(spark), *load_all(spark, data_dir, INBOX_FILES, CATEGORIES)
    )


def inbox_audited_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every pending file using its category's cleaning spec, and audit each one whether or not it succeeds."""
    store = TableStore.copy_of(spark, data_dir, CATEGORIES, FILES, RUNS)
    return runs.run_inbox(store, load(spark, data_dir, INBOX_FILES))


def inbox_clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleaned output of the inbox run, one row per cell, using the source files' headers."""
    records = runs.preview_clean_records(
        load(spark, data_dir, INBOX_FILES), runs.get_default_cleaning_specs()
    )
    return records.selectExpr(
        "delivery_id", "record_no", "explode(record) AS (column_name, cell_value)"
    )


def inbox_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as a new file, an unchanged redelivery or a changed redelivery."""
    return runs.classify_redeliveries(load(spark, data_dir, INBOX_FILES))


def inbox_validated_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate the delivered answer files, and return each file's rule violations and run counts."""
    store = TableStore.copy_of(spark, data_dir, *AUDIT_MODEL.tables)
    return validation.run_validated(
        store, load(spark, data_dir, INBOX_FILES), CATEGORY, validation.ANSWER_RULES
    )


def inferred_schema_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every file with its inferred schema, and return the written cells with its distinct record count."""
    store = TableStore.copy_of(spark, data_dir, CATEGORIES, FILES, RUNS)
    return inferred.run_with_inferred_types(store, load(spark, data_dir, INBOX_FILES))


def inbox_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered meter, police and collision files into their models, and return each row's lineage."""
    return loading.load_deliveries(
        TableStore.scratch(spark), load(spark, data_dir, INBOX_FILES)
    )
