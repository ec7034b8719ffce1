"""Helpers for running this package's functions in Spark's Python workers on size-limited batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tidystar.llm.arrays import run_start_mask, runs
from tidystar.plans.workspace import new_scratch_path
from tidystar.sources import files

# Spark's default of 10,000 rows per batch suits short rows but is too large for documents.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20

_prepared: set[str] = set()
_lock = threading.Lock()


def _build_package_archive() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def prepare_executors(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, and set the Arrow batch byte limit if it is unset.

    A package imported from an archive was already distributed through ``--py-files`` and is not shipped again.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _prepared and Path(__file__).is_file():
            path = f"{new_scratch_path(spark, 'package')}.zip"
            files.create_file_atomically(spark, path, _build_package_archive())
            sc.addPyFile(path)
            _prepared.add(sc.applicationId)


def sanitize_text(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_batch_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a batch of roughly ``size`` bytes each, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    for start, count in zip(*runs(run_start_mask(end_offsets // size))):
        yield slice(start, start + count)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = SLICE_BYTES,
) -> Callable[[str | Column], Column]:
    """Build an Arrow UDF that applies ``func`` to :func:`sanitize_text` output, roughly ``size`` bytes at a time."""
    prepare_executors(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_batch_slices(texts, size)]
        )

    return lambda text: arrow_udf(apply_in_slices, return_type)(sanitize_text(text))
