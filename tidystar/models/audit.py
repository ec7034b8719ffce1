"""Audit trail schema: column error -> record error -> run -> file -> category, and column error -> message."""

from enum import IntEnum

from tidystar.models.spec import Field, ForeignKey, Model, Table, id_field

SUCCEEDED = "succeeded"
READ_FAILED = "read_failed"
TRANSFORM_FAILED = "transform_failed"


class ErrorCode(IntEnum):
    """Types of validation failure."""

    REQUIRED = 1
    TYPE = 2
    LENGTH = 3
    RANGE = 4
    ALLOWED_VALUE = 5
    DUPLICATE_KEY = 6
    ORPHAN_KEY = 7

    @property
    def label(self) -> str:
        return self.name.lower().replace("_", " ")


CATEGORIES = Table(
    "audit_categories",
    (
        id_field("file_category_id"),
        Field("file_category_name", width=255, required=True),
        Field("schema_text"),
    ),
    ("file_category_id",),
)

FILES = Table(
    "audit_files",
    (
        id_field("file_id"),
        id_field("file_category_id"),
        Field("file_name", width=255, required=True),
    ),
    ("file_id",),
    foreign_keys=(ForeignKey("file_category_id", CATEGORIES.name),),
)

# Columns from count_of_column_errors onward are optional. Older audit trails lack them, so they are read as null.
RUNS = Table(
    "audit_runs",
    (
        id_field("processing_file_id"),
        id_field("file_id"),
        Field("time_of_arrival", "timestamp_ntz", required=True),
        Field("process_start_time", "timestamp_ntz", required=True),
        Field("process_end_time", "timestamp_ntz", required=True),
        Field("input_file_size", width=255, required=True),
        Field("initial_count_of_records", "bigint", required=True),
        Field("count_of_processed_records", "bigint", required=True),
        Field("count_of_error_records", "bigint", required=True),
        Field("count_of_distinct_errors", "bigint", required=True),
        Field("count_of_column_errors", "bigint"),
        Field("count_of_distinct_records", "bigint"),
        Field("run_status"),
        Field("delivery_id", "bigint"),
        Field("batch_date", "date"),
    ),
    ("processing_file_id",),
    foreign_keys=(ForeignKey("file_id", FILES.name),),
)

RECORD_ERRORS = Table(
    "audit_record_errors",
    (id_field("record_id"), id_field("processing_file_id"), Field("record_text")),
    ("record_id",),
    foreign_keys=(ForeignKey("processing_file_id", RUNS.name),),
)

MESSAGES = Table(
    "audit_messages",
    (id_field("error_id"), Field("error_message", width=255, required=True)),
    ("error_id",),
)

COLUMN_ERRORS = Table(
    "audit_column_errors",
    (
        id_field("record_id"),
        id_field("error_id"),
        Field("column_name", width=255, required=True),
        Field("error_code", "int", required=True),
    ),
    ("record_id", "column_name", "error_id"),
    foreign_keys=(
        ForeignKey("record_id", RECORD_ERRORS.name),
        ForeignKey("error_id", MESSAGES.name),
    ),
)

AUDIT_MODEL = Model(
    "audit", (CATEGORIES, FILES, RUNS, RECORD_ERRORS, MESSAGES, COLUMN_ERRORS)
)

# Values that fail validation but are retained by a model load, identified by their source feed row.
LOAD_LOG = Table(
    "load_log",
    (
        id_field("row_id"),
        Field("column_name"),
        Field("error_code", "int"),
        Field("error_message"),
        Field("bad_value"),
    ),
)
