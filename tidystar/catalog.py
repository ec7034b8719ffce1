"""Registry of named queries. Each takes ``(spark, data_dir)`` and runs a job or report on a directory of tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidystar.jobs.audit import queries as audit
from tidystar.jobs.crime import queries as crime
from tidystar.jobs.inbox import queries as inbox
from tidystar.jobs.parking import queries as parking
from tidystar.jobs.quality import queries as quality
from tidystar.jobs.social import queries as social
from tidystar.jobs.traffic import queries as traffic
from tidystar.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (parking, social, crime, traffic, inbox, audit, quality, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
