"""Inbox schema: one row per delivered CSV file. ``csv_text`` is null when the file doesn't exist."""

from tidystar.models.spec import Field, Table, id_field

INBOX_FILES = Table(
    "inbox_files",
    (
        id_field("delivery_id"),
        Field("file_path", required=True),
        Field("category_name", required=True),
        Field("arrived_at", "timestamp_ntz", required=True),
        Field("csv_text"),
    ),
    ("delivery_id",),
)
