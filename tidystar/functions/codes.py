"""Code lookups and numeric bucketing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, get, try_element_at, when

from tidystar.functions.text import sql_literals


def decode(code: Column | str, labels: Mapping[str, str | int]) -> Column:
    """Map a code to its label by exact match. Unknown and null codes return null."""
    entries = sql_literals(part for entry in labels.items() for part in entry)
    return try_element_at(expr(f"map({entries})"), code)


def bucket_label(value: Column, start: int, stop: int, width: int) -> Column:
    """Return a value's bucket label, e.g. ``'30-34'``. Buckets are left-closed and cover [start, stop)."""
    if width <= 0 or (stop - start) % width:
        raise ValueError(f"bands of width {width} don't cover {start} to {stop} evenly")
    labels = sql_literals(
        f"{low}-{low + width - 1}" for low in range(start, stop, width)
    )
    index = floor((value - start) / width).cast("int")
    return when((value >= start) & (value < stop), get(expr(f"array({labels})"), index))
