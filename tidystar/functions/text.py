"""Missing value handling, name normalization and SQL quoting."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Strings that represent a missing value in source files. They are matched exactly, without trimming.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Source headers can contain spaces, dots and brackets."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | int | float) -> str:
    """Format a string or number as a SQL literal."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return repr(value)


def sql_literals(values: Iterable[str | int | float]) -> str:
    """Format values as comma-separated SQL literals for an ``IN`` list or an array."""
    return ", ".join(sql_literal(value) for value in values)


def missing_to_null_sql(operand: str, data_type: str = "string") -> str:
    """Return SQL that replaces missing value markers (in strings) and NaN (in doubles) with null."""
    if data_type == "string":
        return f"if({operand} IN ({sql_literals(MISSING_MARKERS)}), NULL, {operand})"
    if data_type == "double":
        return f"nanvl({operand}, NULL)"
    return operand


def missing_to_null(name: str, data_type: str = "string") -> Column:
    """Replace a column's missing value markers or NaN values with null."""
    return expr(missing_to_null_sql(quoted(name), data_type))


def normalize_name_sql(operand: str) -> str:
    """Return SQL that normalizes a name or string key for comparison."""
    return f"lower(rtrim({operand}))"


def normalize_name(name: str) -> Column:
    """Normalize a name or string key for comparison by lowercasing it and trimming trailing spaces."""
    return expr(normalize_name_sql(quoted(name)))


def normalize_header_sql(operand: str) -> str:
    """Return SQL that lowercases a source header and removes underscores, for matching against feed columns."""
    return f"lower(replace({operand}, '_'))"


def normalize_code(name: str) -> Column:
    """Normalize a manually entered code for comparison by lowercasing it and trimming surrounding spaces."""
    return expr(f"lower(trim({quoted(name)}))")


def text_length_sql(operand: str) -> str:
    """Return SQL for the character length excluding trailing spaces, as checked against declared column widths."""
    return f"length(rtrim({operand}))"


def any_not_null(columns: Iterable[str]) -> Column:
    """Check that at least one of the columns is not null."""
    return expr(" OR ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def concat_matching_labels(conditions: dict[str, str]) -> Column:
    """Return the sorted, comma-separated labels whose SQL condition is true, or null if none match."""
    label_exprs = ", ".join(
        f"if({conditions[label]}, {sql_literal(label)}, NULL)"
        for label in sorted(conditions)
    )
    return expr(f"nullif(concat_ws(',', {label_exprs or 'NULL'}), '')")
