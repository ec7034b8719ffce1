"""Incident aggregations by location and time. Each incident is counted once, using its latest report."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    struct,
    when,
)

from tidystar.functions.text import normalize_name
from tidystar.functions.times import us_date_sql
from tidystar.models.spec import INGESTION_ORDER
from tidystar.operators.ranking import first_per_key, latest_per_key, top_per_key
from tidystar.plans.workspace import materialize


def get_latest_incidents(reports: DataFrame) -> DataFrame:
    """Return the latest report for each incident number."""
    return latest_per_key(
        reports.filter("incident_num IS NOT NULL"),
        [normalize_name("incident_num")],
        ["row_id"],
    )


def _month_start() -> Column:
    return expr(f"trunc({us_date_sql('incident_date')}, 'month')").alias("month_start")


def aggregate_by_district_month(reports: DataFrame) -> DataFrame:
    """Count incidents, resolved cases and distinct locations per district, category and month, with monthly change."""
    monthly_counts = (
        get_latest_incidents(reports)
        .groupBy("pd_district", "category", _month_start())
        .agg(
            count("*").alias("incidents"),
            expr("count_if(resolution != 'OPEN')").alias("settled"),
            count_distinct(struct("address", "latitude", "longitude")).alias(
                "locations"
            ),
        )
        .filter("month_start IS NOT NULL")
    )
    window = Window.partitionBy("pd_district", "category").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    prev_month_count = when(is_consecutive, lag("incidents").over(window)).otherwise(0)
    return monthly_counts.withColumn(
        "month_change", col("incidents") - prev_month_count
    )


def get_top_locations(reports: DataFrame, top: int = 10) -> DataFrame:
    """Return each district's top locations by incident count, with their share and most frequent category."""
    location_cols = ["address", "latitude", "longitude"]
    locations = materialize(
        get_latest_incidents(reports)
        .dropna(subset=["pd_district", "address"])
        .groupBy("pd_district", *location_cols, "category")
        .agg(count("*").alias("rows"), F.min("row_id").alias("first_row"))
        .groupBy("pd_district", *location_cols)
        .agg(
            F.sum("rows").alias("incidents"),
            F.min("first_row").alias("first_row"),
            expr("min(struct(category IS NULL, -rows, category)).category").alias(
                "top_category"
            ),
        )
    )
    district_totals = locations.groupBy("pd_district").agg(
        F.sum("incidents").alias("district_incidents")
    )
    ranked = top_per_key(
        locations,
        ["pd_district"],
        [desc("incidents"), "first_row"],
        top,
        "location_rank",
    )
    share = (col("incidents") / col("district_incidents")).alias("district_share")
    return ranked.join(district_totals, "pd_district").select(
        "pd_district",
        "location_rank",
        *location_cols,
        "incidents",
        share,
        "top_category",
    )


def compute_reporting_delays(reports: DataFrame) -> DataFrame:
    """Count incidents by month of occurrence and by months elapsed until their first report was delivered.

    ``share_known`` is the cumulative share of the month's incidents received by then, which shows how long
    late-arriving data keeps changing a month's figures.
    """
    keyed_reports = reports.filter("incident_num IS NOT NULL")
    delays = (
        first_per_key(keyed_reports, [normalize_name("incident_num")], INGESTION_ORDER)
        .select("batch_date", _month_start())
        .dropna()
        .groupBy(
            "month_start",
            expr(
                "int(months_between(trunc(batch_date, 'month'), month_start)) AS months_late"
            ),
        )
        .agg(count("*").alias("incidents"))
    )
    month_window = Window.partitionBy("month_start")
    running_total = F.sum("incidents").over(month_window.orderBy("months_late"))
    return delays.withColumn(
        "share_known", running_total / F.sum("incidents").over(month_window)
    )


def find_frequent_addresses(reports: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every address in at least ``min_share`` of the reports with an address, and none below half that share.

    A single pass builds a mergeable frequent-items sketch per task, so address rows aren't shuffled. The sketch is
    sized to keep the count error below a quarter of ``min_share`` of the rows, regardless of input order.
    """
    max_candidates = math.ceil(2 / min_share)
    summary = reports.filter("address IS NOT NULL").selectExpr(
        f"approx_top_k(address, {max_candidates}, {8 * max_candidates}) AS frequent",
        "count(*) AS total_rows",
    )
    estimates = summary.selectExpr(
        "inline(frequent) AS (address, row_estimate)", "total_rows"
    )
    return estimates.filter(col("row_estimate") >= 0.75 * min_share * col("total_rows"))
