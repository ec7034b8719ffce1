"""File categories. Name matching ignores case and trailing spaces, but not leading spaces or accents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by

from tidystar.functions.text import normalize_name
from tidystar.jobs.audit.trail import register_files
from tidystar.models.audit import CATEGORIES, FILES
from tidystar.operators.dimensions import attach_name_ids, insert_missing_names
from tidystar.operators.joins import join_dimension
from tidystar.plans.workspace import materialize
from tidystar.sources.store import TableStore


def find_categories(inbox: DataFrame, categories: DataFrame) -> DataFrame:
    """Return all stored categories matching each distinct category name in the inbox. Unmatched names are dropped."""
    distinct_names = inbox.select("category_name").distinct()
    matches = distinct_names.join(
        categories,
        normalize_name("category_name") == normalize_name("file_category_name"),
    )
    return matches.select("category_name", "file_category_id", "file_category_name")


def get_or_create_categories(store: TableStore, inbox: DataFrame) -> DataFrame:
    """Insert any new categories from the inbox, and return all categories with their delivery counts."""
    with store.transaction() as tx:
        existing_ids = tx.read(CATEGORIES).select(
            "file_category_id", lit(False).alias("is_new")
        )
        insert_missing_names(
            tx, CATEGORIES, inbox, "category_name", order_by="delivery_id"
        )
    categories = store.read(CATEGORIES)
    name_counts = inbox.groupBy("category_name").count()
    delivery_counts = (
        attach_name_ids(
            name_counts, "category_name", categories, spread_by="category_name"
        )
        .groupBy("file_category_id")
        .agg(F.sum("count").alias("deliveries"))
    )
    return (
        categories.drop("schema_text")
        .join(existing_ids, "file_category_id", "left")
        .join(delivery_counts, "file_category_id", "left")
        .fillna({"is_new": True, "deliveries": 0})
    )


def register_deliveries(store: TableStore, inbox: DataFrame) -> DataFrame:
    """Register each delivery under its category; return it with its size and its path's prior registration count."""
    incoming_files = inbox.selectExpr(
        "delivery_id",
        "category_name",
        "file_path AS file_name",
        "bigint(coalesce(octet_length(csv_text), 0)) AS input_file_size",
    )
    with store.transaction() as tx:
        prior_counts = (
            tx.read(FILES)
            .groupBy("file_name")
            .agg(count("*").alias("stored_registrations"))
        )
        registered = register_files(tx, incoming_files, order_by="delivery_id")
    registered = registered.select("delivery_id", *FILES.columns, "input_file_size")
    return join_dimension(
        registered, prior_counts, "file_name", spread_by="delivery_id"
    ).fillna({"stored_registrations": 0})


def merge_duplicate_categories(store: TableStore) -> DataFrame:
    """Deduplicate categories by name, keeping the smallest id and remapping files to it in a single commit.

    Returns every file with its surviving category and a ``moved`` flag that marks remapped files.
    """
    with store.transaction() as tx:
        categories = tx.read(CATEGORIES).withColumn(
            "key", normalize_name("file_category_name")
        )
        files = tx.read(FILES)
        survivors = categories.groupBy("key").agg(
            F.min("file_category_id").alias("survivor_id"),
            min_by("file_category_name", "file_category_id").alias(
                "file_category_name"
            ),
        )
        id_mapping = materialize(
            categories.select("file_category_id", "key")
            .join(survivors, "key")
            .drop("key")
        )
        duplicate_ids = id_mapping.filter("file_category_id != survivor_id").select(
            "file_category_id"
        )

        def remap_category_ids(df: DataFrame) -> DataFrame:
            return join_dimension(
                df, id_mapping, "file_category_id", spread_by="file_id"
            ).selectExpr(
                "file_id",
                "file_name",
                "coalesce(survivor_id, file_category_id) AS file_category_id",
                "file_category_name",
                "coalesce(survivor_id != file_category_id, false) AS moved",
            )

        tx.append(
            FILES,
            remap_category_ids(tx.delete(FILES, duplicate_ids)).select(*FILES.columns),
        )
        tx.delete(CATEGORIES, duplicate_ids)
    return remap_category_ids(files)
