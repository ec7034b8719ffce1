"""Deletes that respect a model's foreign keys."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from tidystar.models.spec import Model, Table
from tidystar.operators.columns import union_all
from tidystar.operators.constraints import ConstraintViolationError
from tidystar.plans.concurrency import run_concurrently
from tidystar.plans.workspace import materialize
from tidystar.sources.store import Snapshot, Transaction


def delete_rows(tx: Transaction, model: Model, table: Table, keys: DataFrame) -> None:
    """Delete the rows with the given (distinct) primary keys, and their child rows where the foreign key cascades.

    Raises if a row is still referenced by a non-cascading foreign key, which rolls back the transaction.
    """
    keys = materialize(keys)

    def cascade_or_restrict(child: Table, cascade: bool) -> None:
        if cascade:
            deleted = tx.delete(child, keys)
            if model.children_of(child):
                delete_rows(tx, model, child, deleted.select(*child.primary_key))
        elif (
            not tx.read(child)
            .select(*keys.columns)
            .distinct()
            .join(keys, keys.columns, "semi")
            .isEmpty()
        ):
            raise ConstraintViolationError(
                f"rows of {table.name} are still used by {child.name}"
            )

    child_tasks = (
        partial(cascade_or_restrict, child, key.cascade)
        for child, key in model.children_of(table)
    )
    run_concurrently(tx.spark, partial(tx.delete, table, keys), *child_tasks)


def build_deletion_report(
    before: Snapshot, after: Snapshot, tables: Iterable[Table]
) -> DataFrame:
    """Count each table's stored rows before and after a delete."""

    def count_rows(table: Table) -> DataFrame:
        versions = (
            before.read(table)
            .selectExpr("true AS is_old")
            .union(after.read(table).selectExpr("false"))
        )
        return versions.selectExpr(
            f"'{table.name}' AS table_name",
            "count_if(is_old) AS rows_before",
            "count_if(is_old) - count_if(NOT is_old) AS rows_deleted",
            "count_if(NOT is_old) AS rows_after",
        )

    return union_all(map(count_rows, tables))
