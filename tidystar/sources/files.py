"""File and path utilities for any Hadoop-compatible file system."""

import os
import re
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class FileListing:
    """Summary metadata for a file or directory. The fingerprint changes whenever any file changes."""

    total_bytes: int
    largest_bytes: int
    modified_at: datetime | None
    fingerprint: str


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escaped(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` against the working directory. The result has a URI scheme only if the input does."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    return (
        qualified_path.toString()
        if hadoop_path.toUri().getScheme()
        else qualified_path.toUri().getPath()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def has_non_spark_files(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains entries that don't match Spark's output naming patterns."""
    fs, all_entries_glob = get_fs_and_path(spark, f"{escaped(directory)}/*")
    _, spark_output_glob = get_fs_and_path(
        spark, f"{escaped(directory)}/{{part-*,_*,.*,*=*}}"
    )
    return len(fs.globStatus(all_entries_glob) or ()) > len(
        fs.globStatus(spark_output_glob) or ()
    )


def describe(spark: SparkSession, path: str) -> FileListing:
    """Summarize the files at or under ``path`` without opening them. The modification time is in UTC."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    total_bytes, largest_bytes, modified_micros, fingerprint = (
        spark.read.load(escaped(path), format="binaryFile", recursiveFileLookup=True)
        .coalesce(spark.sparkContext.defaultParallelism)
        .selectExpr(
            "coalesce(sum(length), 0)",
            "coalesce(max(length), 0)",
            "unix_micros(max(modificationTime))",
            "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modificationTime)))",
        )
        .first()
    )
    last_modified = (
        None
        if modified_micros is None
        else datetime(1970, 1, 1) + timedelta(microseconds=modified_micros)
    )
    return FileListing(total_bytes, largest_bytes, last_modified, fingerprint)


def get_file_status(spark: SparkSession, path: str) -> tuple[int, datetime] | None:
    """Return a file's size and UTC modification time, or None if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), datetime(1970, 1, 1) + timedelta(
        milliseconds=status.getModificationTime()
    )


def source_file() -> Column:
    """Return each row's source file metadata as ``struct<uri, bytes, modified>``."""
    return expr(
        "struct(_metadata.file_path AS uri, _metadata.file_size AS bytes, _metadata.file_modification_time AS modified)"
    )


def decode_file_path(file_column: str) -> Column:
    """Return the URL-decoded path from a :func:`source_file` column."""
    return expr(f"url_decode(replace({file_column}.uri, '+', '%2B'))")


def modified_at(file_column: str) -> Column:
    """Return the modification time from a :func:`source_file` column as a ``timestamp_ntz`` in UTC."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros({file_column}.modified)"
    )


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches the glob pattern, or None if nothing matches."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    fs, target_path = get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            # A local rename would overwrite the target, whereas a hard link fails if it already exists.
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
        elif fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(path)
    finally:
        fs.delete(temp_path, False)


def make_temporary_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a uniquely named directory under ``parent_dir`` that is deleted when the JVM exits."""
    temp_dir = (
        f"{to_absolute_path(spark, parent_dir).rstrip('/')}/tidystar-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir
