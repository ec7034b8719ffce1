"""Inputs for the named queries and the corpus pipeline: source tables, tokenizer files and the pseudonymization key."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

PSEUDONYM_KEY_CONF = "spark.tidystar.pseudonym.secret"

# This key is public, so pseudonyms generated with it can be reversed. Use it only with sample data.
SAMPLE_KEY = "sample data only"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split excluded from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout split."""
    return read(spark, data_dir, "labels").filter(~is_held_out())


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key. The config name contains "secret", so Spark redacts it in logs."""
    return spark.conf.get(PSEUDONYM_KEY_CONF, SAMPLE_KEY).encode()
