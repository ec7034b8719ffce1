"""Row-level data quality rules."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tidystar.functions.convert import convert_sql, is_finite_sql
from tidystar.functions.text import (
    concat_matching_labels,
    sql_literal,
    sql_literals,
    missing_to_null_sql,
    quoted,
    text_length_sql,
)
from tidystar.models.audit import ErrorCode
from tidystar.models.spec import Field


@dataclass(frozen=True)
class Rule:
    """A validation rule. A row fails when the SQL predicate ``broken_when`` is true; a null result passes."""

    column: str
    code: ErrorCode
    broken_when: str

    @property
    def message(self) -> str:
        return f"{self.column}: {self.code.label}"


def not_null(column: str) -> Rule:
    """Require a non-null value. Empty strings and missing-value markers pass."""
    return Rule(column, ErrorCode.REQUIRED, f"{quoted(column)} IS NULL")


def not_missing(field: Field) -> Rule:
    """Require a value that is not null, NaN or a missing-value marker."""
    return Rule(
        field.name,
        ErrorCode.REQUIRED,
        f"{missing_to_null_sql(quoted(field.name), field.type)} IS NULL",
    )


def in_range(column: str, min_value: float, max_value: float) -> Rule:
    """Require non-missing numbers to be within the inclusive bounds."""
    return Rule(
        column,
        ErrorCode.RANGE,
        f"{missing_to_null_sql(quoted(column), 'double')} NOT BETWEEN {min_value} AND {max_value}",
    )


def one_of(column: str, allowed_values: Iterable[str]) -> Rule:
    """Require non-missing strings to exactly match one of the allowed values."""
    return Rule(
        column,
        ErrorCode.ALLOWED_VALUE,
        f"{missing_to_null_sql(quoted(column))} NOT IN ({sql_literals(allowed_values)})",
    )


def fits_width(field: Field) -> Rule:
    """Require strings to fit the declared width. A cheap byte-length check short-circuits for most values."""
    column_sql = quoted(field.name)
    too_long_sql = f"octet_length({column_sql}) > {field.width} AND {text_length_sql(column_sql)} > {field.width}"
    return Rule(field.name, ErrorCode.LENGTH, too_long_sql)


def has_type(column: str, target_type: str, source_type: str = "string") -> Rule:
    """Require non-null values of ``source_type`` to be convertible to ``target_type``."""
    column_sql = quoted(column)
    if source_type == target_type == "double":
        return Rule(column, ErrorCode.TYPE, f"NOT {is_finite_sql(column_sql)}")
    cast_sql = (
        convert_sql(column_sql, target_type)
        if source_type == "string"
        else f"try_cast({column_sql} AS {target_type})"
    )
    return Rule(
        column, ErrorCode.TYPE, f"{column_sql} IS NOT NULL AND {cast_sql} IS NULL"
    )


def width_rules(fields: Iterable[Field]) -> list[Rule]:
    """Build a length rule for each field with a declared width."""
    return [fits_width(field) for field in fields if field.width]


def conversion_rules(target_types: Mapping[str, str]) -> list[Rule]:
    """Build a rule for each string column that checks it can be converted to its target type."""
    return [
        has_type(column, target_type) for column, target_type in target_types.items()
    ]


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true when a row violates at least one rule."""
    return expr(
        f"coalesce({' OR '.join(f'({rule.broken_when})' for rule in rules) or 'false'}, false)"
    )


def violation_count(rules: Sequence[Rule]) -> Column:
    """Return the number of rules each row violates."""
    return expr(" + ".join(f"if({rule.broken_when}, 1, 0)" for rule in rules))


def reasons(rules: Sequence[Rule]) -> Column:
    """Return each row's comma-separated violation messages, or null for a valid row."""
    return concat_matching_labels({rule.message: rule.broken_when for rule in rules})


def split_valid_invalid(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, adding a ``reasons`` column to the invalid rows."""
    is_invalid = violates_any(rules)
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "reasons", reasons(rules)
    )


def violations(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """Return one row per violation: the ``keep`` columns, then column_name, error_code, error_message and bad_value."""
    violation_structs_sql = ", ".join(
        f"if({rule.broken_when}, named_struct('column_name', {sql_literal(rule.column)}, 'error_code', {rule.code:d},"
        f" 'error_message', {sql_literal(rule.message)}, 'bad_value', string({quoted(rule.column)})), NULL)"
        for rule in rules
    )
    exploded_df = df.filter(violates_any(rules)).selectExpr(
        *keep, f"explode(array({violation_structs_sql})) AS _violation"
    )
    return exploded_df.filter("_violation IS NOT NULL").select(*keep, "_violation.*")
