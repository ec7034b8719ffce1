"""Load delivered CSV files from a landing directory as inbox rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidystar.models.inbox import INBOX_FILES
from tidystar.models.spec import Field, Table, id_field
from tidystar.operators.dimensions import extend_dimension
from tidystar.operators.joins import join_dimension
from tidystar.sources import files
from tidystar.sources.csv_records import read_whole_text_files
from tidystar.sources.store import TableStore

KNOWN_DELIVERIES = Table(
    "known_deliveries",
    (id_field("delivery_id"), Field("arrived_at", "timestamp_ntz"), Field("file_path")),
    ("delivery_id",),
)


def read_deliveries(store: TableStore, path: str, category: str) -> DataFrame:
    """Read each non-empty file at or under ``path`` as one delivery, using its modification time as the arrival time.

    Delivery IDs are assigned in arrival order and persisted in the store, so they are stable across reruns and a
    replaced file counts as a new delivery. Each file must fit in a task's memory; use the file jobs for larger files.
    """
    key_columns = KNOWN_DELIVERIES.columns[1:]
    files_df = read_whole_text_files(store.spark, [str(path)]).withColumn(
        "file", files.source_file()
    )
    files_df = files_df.withColumns(
        {
            "arrived_at": files.modified_at("file"),
            "file_path": files.decode_file_path("file"),
        }
    )
    store.retrying(
        lambda tx: extend_dimension(
            tx, KNOWN_DELIVERIES, files_df, key_columns, order_by=key_columns
        )
    )
    joined_df = join_dimension(
        files_df, store.read(KNOWN_DELIVERIES), key_columns, how="inner", spread_by=None
    )
    inbox_df = joined_df.withColumns(
        {"category_name": lit(category), "csv_text": col("value")}
    )
    return inbox_df.select(*INBOX_FILES.columns)
