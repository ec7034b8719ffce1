"""Date and ``TIMESTAMP_NTZ`` helpers, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, substring, substring_index, weekday

from tidystar.functions.convert import matches_sql
from tidystar.functions.text import sql_literals, quoted

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_US_DATE = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
_CLOCK_TIME = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would produce a time-zone-aware timestamp."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def _iso_date_sql(name: str) -> str:
    column = quoted(name)
    iso_date = f"concat_ws('-', substr({column}, 7, 4), substr({column}, 1, 2), substr({column}, 4, 2))"
    return f"if({matches_sql(column, _US_DATE)}, {iso_date}, NULL)"


def us_date_sql(name: str) -> str:
    """Return SQL that strictly parses an ``MM/dd/yyyy`` string as a date. Invalid dates become null."""
    return f"try_cast({_iso_date_sql(name)} AS date)"


def clock_time_sql(name: str) -> str:
    """Return SQL that keeps strict ``HH:mm`` strings from 00:00 to 23:59. Other values become null."""
    return f"if({matches_sql(quoted(name), _CLOCK_TIME)}, {quoted(name)}, NULL)"


def combine_date_time(date_col: str, time_col: str) -> Column:
    """Strictly parse ``MM/dd/yyyy`` and ``HH:mm`` columns into one timestamp, or null if either is invalid."""
    return expr(
        f"try_cast(concat({_iso_date_sql(date_col)}, ' ', {clock_time_sql(time_col)}, ':00') AS timestamp_ntz)"
    )


def weekday_name(timestamp: Column) -> Column:
    """Return the English weekday name, regardless of locale."""
    return get(
        expr(f"array({sql_literals(WEEKDAYS)})"), weekday(timestamp.cast("date"))
    )


def time_of_day(timestamp: Column) -> Column:
    """Extract the ``HH:mm:ss`` part of a timestamp."""
    return substring(substring_index(timestamp.cast("string"), " ", -1), 1, 8)


def hour_start(name: str) -> Column:
    """Truncate a timestamp to the hour."""
    column = quoted(name)
    return expr(
        f"make_timestamp_ntz(year({column}), month({column}), day({column}), hour({column}), 0, 0)"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("interval second").cast("decimal(19, 6)").cast("double")
