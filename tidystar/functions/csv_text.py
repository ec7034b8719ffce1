"""Parse CSV text stored in a column into records and fields.

Fields are delimited by commas and records by LF or CRLF. A field that starts with a quote extends to the closing
quote, may contain commas and line breaks, and escapes quotes by doubling them. Any other quote is a literal
character. Whitespace is not trimmed.

The functions return SQL strings so they can be used inside array lambdas. All regex quantifiers are
possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from collections.abc import Iterable

from tidystar.functions.text import normalize_header_sql, sql_literal

# Maps feed column names to their source file headers, where the two differ.
SOURCE_HEADERS = {
    "meter_comments": "COMMENTS",
    "incident_date": "Date",
    "incident_time": "Time",
    "at_intersection": "intersection",
    "offset_distance": "distance",
}

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED_TEXT}'
_ANY_FIELD = rf'(?:"{_INSIDE_QUOTES}(?:"|\z))?+{_UNQUOTED_TEXT}'
_LINE_WITHOUT_QUOTES = r'[^"\r\n]*+'
_RECORD = rf"(?:\A\ufeff)?+({_LINE_WITHOUT_QUOTES}|{_ANY_FIELD}(?:,{_ANY_FIELD})*+)(?:\r?\n|\z)"
_UNCLOSED_QUOTE_RECORD = rf'(?:{_CLOSED_FIELD},)*+"{_INSIDE_QUOTES}\z'
_QUOTED_PART = rf'\A"({_INSIDE_QUOTES})"'


def records_sql(text: str) -> str:
    """Return SQL that splits CSV text into raw records, header first, dropping blank lines and any byte order mark."""
    return (
        f"filter(regexp_extract_all({text}, r'{_RECORD}', 1), line -> trim(line) != '')"
    )


def has_open_quote_sql(record: str) -> str:
    """Return SQL that tests whether a raw record ends inside a quoted field."""
    return rf"""(contains({record}, '"') AND {record} RLIKE r'\A{_UNCLOSED_QUOTE_RECORD}')"""


def _raw_fields_sql(record: str) -> str:
    return f"regexp_extract_all(concat({record}, ','), r'({_ANY_FIELD}),', 1)"


def field_count_sql(record: str) -> str:
    """Return SQL for the number of fields in a raw record, or null if it has an unclosed quote."""
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN octet_length({record}) - octet_length(replace({record}, ',')) + 1
        WHEN NOT {has_open_quote_sql(record)} THEN size({_raw_fields_sql(record)}) END"""


def fields_sql(record: str) -> str:
    """Return SQL that splits a raw record into unquoted fields. The record must not have an unclosed quote."""
    unescaped = f"""replace(regexp_extract(field, r'{_QUOTED_PART}', 1), '""', '"')"""
    unquoted = f"""if(startswith(field, '"'), {unescaped} || regexp_replace(field, r'{_QUOTED_PART}', ''), field)"""
    parsed_fields = f"transform({_raw_fields_sql(record)}, field -> {unquoted})"
    return f"""if(contains({record}, '"'), {parsed_fields}, split({record}, ',', -1))"""


def header_indexes_sql(header: str, columns: Iterable[str]) -> str:
    """Return SQL for each feed column's header index, matched by name or source alias, or -1 if absent."""
    name_pairs = ", ".join(
        f"array({sql_literal(name)}, {sql_literal(SOURCE_HEADERS.get(name, name))})"
        for name in columns
    )
    is_match = f"{normalize_header_sql('found')} IN ({normalize_header_sql('known[0]')}, {normalize_header_sql('known[1]')})"
    first_index = (
        f"int(array_position(transform({header}, found -> {is_match}), true)) - 1"
    )
    return f"transform(array({name_pairs}), known -> {first_index})"
