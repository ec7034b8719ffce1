"""JSON serialization and parsing of records."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, schema_of_variant, when

from tidystar.functions.text import quoted


def record_json(columns: Iterable[str]) -> Column:
    """Serialize the columns as a JSON object.

    Null fields are included so that missing values stay visible. JSON cannot represent infinity, so it is
    written as the string ``"Infinity"``.
    """
    return expr(
        f"to_json(struct({', '.join(map(quoted, columns))}), map('ignoreNullFields', 'false'))"
    )


def parse_json_object(name: str) -> Column:
    """Parse a JSON object's top-level fields into ``map<string, variant>``. Any other input returns null.

    Spark's parsers stop after the first value, so the input is wrapped in a single-element array to
    reject trailing content. For duplicate keys, a lookup returns the first value.
    """
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'bad')"
    wrapped = f"""concat('{{"items":[', {quoted(name)}, ']}}')"""
    parsed = f"from_json({wrapped}, 'items array<map<string, variant>>, bad string', {options})"
    unwrapped = f"transform(array({parsed}), it -> if(it.bad IS NULL AND size(it.items) = 1, get(it.items, 0), NULL))[0]"
    return expr(rf"if({quoted(name)} RLIKE r'\}}\s*+\z', {unwrapped}, NULL)")


def json_string(value: Column) -> Column:
    """Return the decoded string from a JSON variant, or null if the value is not a string."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
