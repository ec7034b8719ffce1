"""Shared helpers for the ``sql`` modules, which hold a DuckDB reference implementation of each query.

Tests compare the Spark jobs against the reference SQL, so it shares no code or constants with the jobs. It expects
each table to be registered as a view of the same name, with NaN converted to null.
"""

NULL_MARKERS = """('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A',
    '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""


def nullify_markers(table: str) -> str:
    """Return a subquery that replaces missing-value markers with null, as reading the table from CSV would."""
    return f"(SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN {NULL_MARKERS} THEN COLUMNS(*) END FROM {table})"


def normalize_name(expr: str) -> str:
    """Return SQL that lowercases a name and trims trailing spaces."""
    return f"lower(rtrim({expr}, ' '))"


def is_decimal(expr: str) -> str:
    """Return SQL that checks whether a string is a decimal number."""
    return rf"regexp_full_match(trim({expr}, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def as_integer(expr: str, data_type: str = "INTEGER") -> str:
    """Return SQL that parses an integer, allowing a zero fraction such as ``12.00``. Invalid input yields null."""
    return rf"TRY_CAST(regexp_extract(trim({expr}, ' '), '^([+-]?[0-9]+)(\.0+)?$', 1) AS {data_type})"


def as_time(expr: str, pattern: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Return SQL that parses a timestamp, yielding null unless it round-trips to exactly the input string."""
    parsed = f"try_strptime({expr}, '{pattern}')"
    return f"CASE WHEN strftime({parsed}, '{pattern}') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


def as_point(latitude: str, longitude: str) -> str:
    """Return SQL that formats coordinates as a WKT point, yielding null if either is missing or out of range."""
    return f"""CASE WHEN abs({latitude}) <= 90 AND abs({longitude}) <= 180
        THEN printf('POINT (%.6f %.6f)', round({longitude}, 6) + 0, round({latitude}, 6) + 0) END"""


def too_wide(columns_by_width: dict[int, str]) -> str:
    """Return SQL that checks whether any column exceeds its maximum width. Column names are space-separated."""
    conditions = (
        f"length(rtrim({name}, ' ')) > {width}"
        for width, names in columns_by_width.items()
        for name in names.split()
    )
    return f"coalesce({' OR '.join(conditions)}, false)"
