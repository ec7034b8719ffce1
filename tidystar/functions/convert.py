"""Strict casts from manually entered strings to declared types. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tidystar.functions.text import quoted

# Accepted input formats. Spark's own casts are far more lenient, accepting '12d', 'yes' or a bare year.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
INTEGER_WITH_ZERO_FRACTION_PATTERN = r"\A *+[+-]?[0-9]++(\.0++)? *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"
ISO_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_TRUE_FLAG = r"(?i)\A *+(1|true) *+\z"
_FALSE_FLAG = r"(?i)\A *+(0|false) *+\z"

# Formats accepted in typed CSV columns: those above, plus the formats used when writing cleaned files.
_DATE = r"(?:[+-][0-9]{4,}+|[0-9]{4})-[0-9]{2}-[0-9]{2}"
_TIME = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
FILE_TYPE_PATTERNS = {
    **dict.fromkeys(
        ("tinyint", "smallint", "int", "bigint"), INTEGER_WITH_ZERO_FRACTION_PATTERN
    ),
    **dict.fromkeys(
        ("float", "double", "decimal"), rf"{DECIMAL_PATTERN}|\A-?Infinity\z"
    ),
    "boolean": f"{_TRUE_FLAG}|{_FALSE_FLAG}",
    "date": rf"\A{_DATE}\z",
    "timestamp_ntz": rf"\A{_DATE}{_TIME}\z",
    "timestamp": rf"\A{_DATE}{_TIME}(?:Z|[+-][0-9:]++)?\z",
}


def matches_sql(operand: str, pattern: str) -> str:
    """Return SQL that tests ``operand`` against a regular expression."""
    return f"{operand} RLIKE r'{pattern}'"


def convert_sql(operand: str, data_type: str) -> str:
    """Return SQL that casts the string ``operand`` to ``data_type``; see :func:`convert`."""
    if data_type == "string":
        return operand
    if data_type in ("int", "bigint"):
        integer_part = f"try_cast(substring_index({operand}, '.', 1) AS {data_type})"
        return f"if({matches_sql(operand, INTEGER_WITH_ZERO_FRACTION_PATTERN)}, {integer_part}, NULL)"
    if data_type == "double":
        number = f"try_cast({operand} AS double)"
        return f"if({matches_sql(operand, DECIMAL_PATTERN)} AND {is_finite_sql(number)}, {number}, NULL)"
    if data_type == "boolean":
        return (
            f"CASE WHEN {matches_sql(operand, _TRUE_FLAG)} THEN true"
            f" WHEN {matches_sql(operand, _FALSE_FLAG)} THEN false END"
        )
    if data_type == "timestamp_ntz":
        return f"if({matches_sql(operand, ISO_DATETIME_PATTERN)}, try_cast({operand} AS timestamp_ntz), NULL)"
    raise ValueError(f"no conversion from text to {data_type}")


def convert(name: str, data_type: str) -> Column:
    """Cast a string column to ``data_type``, returning null for invalid values.

    Integers may have an all-zero fraction, as in spreadsheet exports, and must fit their type. Doubles must
    be finite. Booleans must be 1, 0, true or false. Timestamps must match ``yyyy-MM-dd HH:mm:ss`` exactly.
    """
    return expr(convert_sql(quoted(name), data_type))


def is_finite_sql(operand: str) -> str:
    """Return a SQL predicate that is false for NaN and infinite values."""
    return f"abs({operand}) < double('inf')"
