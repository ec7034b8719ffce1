"""Data quality checks for a model's constraints. Parquet doesn't enforce them, so loads validate before committing."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from tidystar.functions.text import normalize_name_sql
from tidystar.models.spec import Field, Model, Table
from tidystar.operators import rules
from tidystar.operators.columns import union_all
from tidystar.plans.workspace import materialize
from tidystar.sources.store import Snapshot
from tidystar.sources.tables import create_dataframe

_CHECKS_TABLE = Table(
    "checks",
    (
        Field("check_no", "int"),
        Field("model"),
        Field("table_name"),
        Field("column_name"),
        Field("rule"),
    ),
)


class ConstraintViolationError(ValueError):
    """Raised when rows violate a key constraint of their model."""


class _Check(NamedTuple):
    table: Table
    columns: tuple[str, ...]
    rule: str
    broken_when: str | None = None
    parent: str | None = None


# Evaluated per key value: `uses` is its row count in the checked table, `offers` its row count in the parent table.
_KEY_VIOLATION_CONDITIONS = {
    "primary key": "uses > 1 OR is_null",
    "unique": "uses > 1",
    "foreign key": "offers = 0 AND NOT is_null",
}


def _build_key_checks(model: Model) -> list[_Check]:
    checks = []
    for table in model.tables:
        checks += [_Check(table, table.primary_key, "primary key")]
        checks += [_Check(table, (column,), "unique") for column in table.unique]
        checks += [
            _Check(table, (key.column,), "foreign key", parent=key.parent)
            for key in table.foreign_keys
        ]
    return checks


def _build_row_checks(
    table: Table, actual_types: Mapping[str, str], integer_type: str
) -> list[_Check]:
    expected_types = {
        name: integer_type if dtype == "bigint" else dtype
        for name, dtype in table.types.items()
    }
    row_rules = [
        *(rules.not_null(field.name) for field in table.fields if field.required),
        *(
            rules.has_type(name, dtype, actual_types[name])
            for name, dtype in expected_types.items()
            if dtype != "string"
        ),
        *rules.width_rules(table.fields),
    ]
    return [
        _Check(table, (rule.column,), rule.code.label, rule.broken_when)
        for rule in row_rules
    ]


def _key_sql(check: _Check) -> str:
    types = check.table.types
    parts = [
        normalize_name_sql(name) if types[name] == "string" else f"string({name})"
        for name in check.columns
    ]
    return parts[0] if len(parts) == 1 else f"to_json(array({', '.join(parts)}))"


def _count_key_violations(
    tables: Mapping[Table, DataFrame], checks: Mapping[int, _Check]
) -> DataFrame:
    """Count the rows that violate each key constraint, using one scan per table and one shared shuffle.

    Each row emits its key values for the checks on its own table and for the foreign keys that reference it.
    Counts are partially aggregated before the shuffle, so a hot key costs one row per task. A key that is an
    integer in all its tables is not cast to string.
    """

    def key_fields_sql(check: _Check) -> str:
        related_dfs = (
            df
            for table, df in tables.items()
            if table == check.table or table.name == check.parent
        )
        column, *other_columns = check.columns
        if not other_columns and all(
            dict(df.dtypes)[column] in ("int", "bigint") for df in related_dfs
        ):
            return f"'number', bigint({column}), 'text', string(NULL)"
        return f"'number', bigint(NULL), 'text', {_key_sql(check)}"

    def key_structs_sql(table: Table) -> list[str]:
        roles = [
            (check_no, 1, 0)
            for check_no, check in checks.items()
            if check.table == table
        ]
        roles += [
            (check_no, 0, 1)
            for check_no, check in checks.items()
            if check.parent == table.name
        ]
        return [
            f"named_struct('check_no', {n}, {key_fields_sql(checks[n])}, 'uses', {row_count}, 'offers', {parent_count})"
            for n, row_count, parent_count in roles
        ]

    keys_df = union_all(
        df.selectExpr(f"inline(array({', '.join(key_structs_sql(t))}))")
        for t, df in tables.items()
    )
    key_counts = (
        keys_df.groupBy("check_no", "number", "text")
        .agg(F.sum("uses").alias("uses"), F.sum("offers").alias("offers"))
        .withColumn("is_null", isnull("number") & isnull("text"))
    )
    is_violation = expr(
        f"CASE check_no {' '.join(f'WHEN {n} THEN {_KEY_VIOLATION_CONDITIONS[c.rule]}' for n, c in checks.items())} END"
    )
    return key_counts.groupBy("check_no").agg(
        F.sum("uses").alias("rows_checked"),
        F.sum(when(is_violation, col("uses")).otherwise(0)).alias("violations"),
    )


def _count_row_violations(df: DataFrame, checks: Mapping[int, _Check]) -> DataFrame:
    counts_sql = ", ".join(
        f"named_struct('check_no', {check_no}, 'rows_checked', count(*), 'violations', count_if({check.broken_when}))"
        for check_no, check in checks.items()
    )
    return df.selectExpr(f"array({counts_sql}) AS counts").selectExpr("inline(counts)")


def build_constraint_report(
    model: Model, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return one row per constraint in the model, with counts of checked rows and violations.

    Columns may still be strings, in which case the type check counts the values that can't be cast. String keys
    ignore case and trailing spaces, a unique column allows one null, and null foreign keys are valid.
    """
    key_checks = dict(enumerate(_build_key_checks(model)))
    checks = dict(key_checks)
    counts = [_count_key_violations(tables, key_checks)]
    for table in model.tables:
        actual_types = dict(tables[table].dtypes)
        row_checks = dict(
            enumerate(
                _build_row_checks(table, actual_types, model.integer_type), len(checks)
            )
        )
        checks.update(row_checks)
        if row_checks:
            counts.append(_count_row_violations(tables[table], row_checks))
    check_records = (
        dict(
            zip(
                _CHECKS_TABLE.columns,
                (check_no, model.name, c.table.name, ",".join(c.columns), c.rule),
            )
        )
        for check_no, c in checks.items()
    )
    checks_df = create_dataframe(counts[0].sparkSession, _CHECKS_TABLE, check_records)
    return (
        checks_df.join(union_all(counts), "check_no", "left").drop("check_no").fillna(0)
    )


def with_source_key_check(
    report: DataFrame, table: Table, column: str, feed: DataFrame, *group_by: str
) -> DataFrame:
    """Replace the report's counts for a primary or unique key with counts from the feed, before deduplication.

    The key only has to be unique within each group of the ``group_by`` columns.
    """
    check = _Check(
        table, (column,), "primary key" if table.primary_key == (column,) else "unique"
    )
    key_counts = feed.groupBy(expr(_key_sql(check)).alias("key"), *group_by).agg(
        count("*").alias("uses")
    )
    key_counts = key_counts.withColumn("is_null", isnull("key"))
    labels = {"table_name": table.name, "column_name": column, "rule": check.rule}
    counts = key_counts.selectExpr(
        "sum(uses) AS delivered",
        f"sum(if({_KEY_VIOLATION_CONDITIONS[check.rule]}, uses, 0)) AS offending",
    )
    counts = counts.withColumns({name: lit(label) for name, label in labels.items()})
    overrides = {
        "rows_checked": coalesce("delivered", "rows_checked"),
        "violations": coalesce("offending", "violations"),
    }
    return (
        report.join(materialize(counts), list(labels), "left")
        .withColumns(overrides)
        .select(*report.columns)
    )


def verify_keys(snapshot: Snapshot, model: Model) -> None:
    """Raise if stored or pending rows violate a primary key, unique or foreign key constraint of the model."""
    checks = dict(enumerate(_build_key_checks(model)))
    counts = _count_key_violations(
        {table: snapshot.read(table) for table in model.tables}, checks
    )
    failures = [
        (checks[row.check_no], row.violations)
        for row in counts.filter("violations > 0").collect()
    ]
    if failures:
        messages = (
            f"{c.table.name}({', '.join(c.columns)}): {c.rule} in {num_rows} rows"
            for c, num_rows in failures
        )
        raise ConstraintViolationError("; ".join(sorted(messages)))


def orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the non-null values of ``column`` missing from the parent, with their row counts as ``child_rows``."""
    child_counts = (
        child.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("child_rows"))
    )
    return child_counts.join(parent.select(column), column, "anti")
