"""Scratch storage shared by all executors, and lineage truncation that tolerates executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidystar.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scoped_tables: ContextVar[tuple[list[str], ...]] = ContextVar(
    "scoped_tables", default=()
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, in a folder made for this application under ``spark.checkpoint.dir``.

    That folder, and nothing else, is removed when the application's JVM ends.
    """
    checkpoint_dir = _get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = files.make_temporary_folder(
                spark, checkpoint_dir
            )
    return f"{_application_folders[cache_key]}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables that :func:`materialize` creates within the block and delete them on exit."""
    table_paths: list[str] = []
    token = _scoped_tables.set((table_paths, *_scoped_tables.get()))
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in table_paths:
            fs, hadoop_path = files.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(
    df: DataFrame,
    partition_by: str | None = None,
    *,
    outlive_scope: bool = False,
    read_as: StructType | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss, so partition-dependent values are never recomputed.
    It also gives downstream joins accurate size statistics. With ``outlive_scope``, the table outlives the
    innermost :func:`scratch_scope` and is cleaned up by the enclosing one. ``read_as`` overrides the read schema
    with a storage-compatible one, such as one with MLlib vectors in place of their structs. ``compression``
    overrides the session's Parquet codec.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    if scopes := _scoped_tables.get()[int(outlive_scope) :]:
        scopes[0].append(path)
    df.write.options(**files.NO_SUCCESS_MARKER).parquet(
        path, partitionBy=partition_by, compression=compression
    )
    return spark.read.schema(read_as or df.schema).parquet(path)
