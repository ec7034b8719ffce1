"""Per-category schemas: schema inference, drift detection and typed reads."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, from_json, min_by

from tidystar.functions.convert import (
    DECIMAL_PATTERN,
    BOOLEAN_PATTERN,
    convert_sql,
    matches_sql,
)
from tidystar.functions.inference import narrowest_type_sql
from tidystar.functions.json_text import parse_json_object
from tidystar.functions.text import sql_literals, missing_to_null_sql, quoted
from tidystar.jobs.inbox.parsing import data_records, parse_deliveries, profile_columns
from tidystar.models.audit import CATEGORIES
from tidystar.models.spec import Table
from tidystar.operators.columns import deduplicate_column_names
from tidystar.operators.dimensions import attach_name_ids
from tidystar.operators.joins import join_dimension
from tidystar.plans.concurrency import run_concurrently
from tidystar.plans.workspace import materialize
from tidystar.sources.store import TableStore, Transaction

SCHEMA_TYPES = ("long", "double", "boolean", "string")


def _cast_field_sql(value: str, declared_type: str) -> str:
    """Build SQL that casts a field to its declared type, yielding null for invalid values."""
    if declared_type in ("double", "boolean"):
        pattern = DECIMAL_PATTERN if declared_type == "double" else BOOLEAN_PATTERN
        return f"if({matches_sql(value, pattern)}, try_cast({value} AS {declared_type}), NULL)"
    return convert_sql(value, "bigint" if declared_type == "long" else "string")


def parse_stored_schemas(categories: DataFrame) -> DataFrame:
    """Parse ``schema_text`` into a ``schema`` map, keeping only JSON objects with unique names and supported types."""
    with_valid_json = categories.filter(parse_json_object("schema_text").isNotNull())
    parsed = with_valid_json.select(
        "file_category_id",
        from_json("schema_text", "map<string,string>").alias("schema"),
    )
    parsed = parsed.filter("size(array_distinct(map_keys(schema))) = size(schema)")
    return parsed.filter(
        f"forall(map_values(schema), declared -> declared IN ({sql_literals(SCHEMA_TYPES)}))"
    )


def _parse_category_deliveries(
    inbox: DataFrame, categories: DataFrame, selected: DataFrame
) -> DataFrame:
    """Parse only the deliveries in the ``selected`` categories, joining on the columns of ``selected`` as extra fields."""
    resolved = attach_name_ids(
        inbox, "category_name", categories, spread_by="delivery_id", how="inner"
    )
    return parse_deliveries(
        join_dimension(
            resolved, selected, "file_category_id", how="inner", spread_by="delivery_id"
        )
    )


def register_schemas(store: TableStore, inbox: DataFrame) -> DataFrame:
    """Infer a schema for each stored category without one, using all its readable files, and store it as JSON.

    Returns the inferred columns and the number of files containing each.
    """
    with store.transaction() as tx:
        categories = tx.read(CATEGORIES)
        files = _parse_category_deliveries(
            inbox,
            categories,
            categories.filter("schema_text IS NULL").select("file_category_id"),
        )
        inferred = materialize(
            profile_columns(files, ["file_category_id", "delivery_id"])
            .groupBy("file_category_id", "delivery_id", "column_name")
            .agg(
                min_by("fitting_types", "column_no").alias("fitting_types"),
                F.min("column_no").alias("column_no"),
            )
            .groupBy("file_category_id", "column_name")
            .agg(
                F.expr(narrowest_type_sql("bit_and(fitting_types)")).alias(
                    "column_type"
                ),
                count("*").alias("file_count"),
                avg("column_no").alias("usual_position"),
            )
        )
        entries_sql = "array_sort(collect_list(struct(usual_position, struct(column_name, column_type) AS entry))).entry"
        schemas = inferred.groupBy("file_category_id").agg(
            F.expr(f"to_json(map_from_entries({entries_sql}))").alias("learnt")
        )
        joined = categories.join(schemas, "file_category_id", "left")
        tx.replace(
            CATEGORIES,
            joined.withColumn("schema_text", coalesce("schema_text", "learnt")).drop(
                "learnt"
            ),
        )
    return inferred.drop("usual_position")


def detect_schema_drift(inbox: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each readable file's missing and unexpected columns relative to its category's stored schema."""
    missing_sql = "transform(array_except(map_keys(schema), header), name -> (name, 'missing' AS drift))"
    unexpected_sql = "transform(array_except(header, map_keys(schema)), name -> (name, 'unexpected' AS drift))"
    files = _parse_category_deliveries(
        inbox, categories, parse_stored_schemas(categories)
    ).filter("readable")
    return files.selectExpr(
        "delivery_id",
        "file_category_id",
        "schema",
        f"inline({missing_sql} || {unexpected_sql})",
    ).selectExpr(
        "delivery_id",
        "name AS column_name",
        "file_category_id",
        "drift",
        "schema[name] AS declared_type",
    )


def typed_table_name(category_id: int) -> str:
    """Return the name of the table that holds a category's typed records."""
    return f"category_{category_id}_records"


def _write_typed_table(
    tx: Transaction, records: DataFrame, category_id: int, schema: Mapping[str, str]
) -> None:
    names = deduplicate_column_names(["delivery_id", "record_no", *schema])[2:]
    cast_exprs = (
        _cast_field_sql(f"cells[{index}]", declared_type)
        for index, declared_type in enumerate(schema.values())
    )
    typed = records.filter(col("file_category_id") == category_id).selectExpr(
        "delivery_id",
        "record_no",
        *(f"{expr} AS {quoted(name)}" for expr, name in zip(cast_exprs, names)),
    )
    tx.replace(Table.of(typed_table_name(category_id), typed.dtypes), typed)


def _find_type_mismatches(records: DataFrame) -> DataFrame:
    cells_sql = "inline(arrays_zip(names, types, cells)) AS (column_name, declared_type, cell_value)"
    is_mismatch = " OR ".join(
        f"declared_type = '{t}' AND {_cast_field_sql('cell_value', t)} IS NULL"
        for t in SCHEMA_TYPES
    )
    return records.selectExpr("delivery_id", "record_no", cells_sql).filter(
        f"cell_value IS NOT NULL AND ({is_mismatch})"
    )


def read_by_schema(
    store: TableStore, inbox: DataFrame, categories: DataFrame
) -> DataFrame:
    """Write one typed table per category with a schema, resolving columns by name, and return the type mismatches.

    Mismatched values and missing columns are written as null. Files are parsed once for all categories; only
    the schemas, one per output table, are collected to the driver.
    """
    schemas = parse_stored_schemas(categories).selectExpr(
        "file_category_id", "map_keys(schema) AS names", "map_values(schema) AS types"
    )
    positions = F.expr(
        "transform(names, name -> int(array_position(header, name)) - 1)"
    )
    files = _parse_category_deliveries(
        inbox, categories, schemas.drop("types")
    ).withColumn("positions", positions)
    records = data_records(
        files, ["file_category_id", "delivery_id", "positions"]
    ).selectExpr(
        "delivery_id",
        "record_no",
        f"transform(positions, position -> {missing_to_null_sql('get(fields, position)')}) AS cells",
        "file_category_id",
    )
    records = materialize(records, partition_by="file_category_id")
    with store.transaction() as tx:
        writes = (
            partial(
                _write_typed_table, tx, records, category_id, dict(zip(names, types))
            )
            for category_id, names, types in schemas.collect()
        )
        run_concurrently(store.spark, *writes)
    record_key = ["delivery_id", "record_no"]
    return _find_type_mismatches(
        join_dimension(
            records, schemas, "file_category_id", how="inner", spread_by=record_key
        )
    )
