"""Reports on collision casualties, locations and times. Each case is deduplicated to its primary report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    min_by,
)

from tidystar.functions import geo
from tidystar.functions.convert import convert
from tidystar.functions.times import combine_date_time, weekday_name
from tidystar.jobs.crime.reports import get_latest_incidents
from tidystar.jobs.traffic.model import current_rows, get_primary_reports
from tidystar.operators.components import connected_components
from tidystar.operators.joins import join_dimension
from tidystar.operators.nearest import find_nearest_sites
from tidystar.operators.ranking import latest_per_key
from tidystar.plans.workspace import materialize

CELLS_PER_DEGREE = 1000

# Cell id = cell_y * stride + cell_x. This preserves cell order and leaves a gap between rows at longitude 180.
_CELL_ROW_STRIDE = 1000 * CELLS_PER_DEGREE


def is_severe() -> Column:
    """Return whether a collision is severe or fatal, or null if its severity is missing."""
    return expr("collision_severity IN ('Severe', 'Fatal')")


def with_casualties(reports: DataFrame) -> DataFrame:
    """Add ``killed`` and ``injured`` columns, treating null and negative counts as 0."""
    return reports.selectExpr(
        "*",
        "greatest(number_killed, 0) AS killed",
        "greatest(number_injured, 0) AS injured",
    )


def _casualty_totals() -> list[Column]:
    return [
        count("*").alias("collisions"),
        F.sum("killed").alias("killed"),
        F.sum("injured").alias("injured"),
    ]


def summarize_casualties_by_conditions(reports: DataFrame) -> DataFrame:
    """Aggregate collisions, casualties and the share of severe collisions by weather, road surface and lighting."""
    by_conditions = with_casualties(get_primary_reports(reports)).groupBy(
        "weather_1", "road_surface", "lighting"
    )
    return by_conditions.agg(
        *_casualty_totals(), avg(is_severe().cast("int")).alias("severe_share")
    )


def rank_violations(reports: DataFrame) -> DataFrame:
    """Rank violation groups by collision count within each year. A collision counts once per distinct group."""
    year = F.year(convert("collision_datetime", "timestamp_ntz"))
    primary_reports = (
        with_casualties(get_primary_reports(reports))
        .withColumn("accident_year", year)
        .filter("accident_year IS NOT NULL")
    )
    violation_reports = reports.dropna(subset=["case_id", "vz_pcf_group"])
    collision_columns = ("accident_year", "killed", "injured")
    totals = materialize(
        current_rows(
            violation_reports,
            materialize(
                primary_reports.select("case_id", "data_updated_at", *collision_columns)
            ),
            *collision_columns,
        )
        .select("case_id", "vz_pcf_group", *collision_columns)
        .distinct()
        .groupBy("accident_year", "vz_pcf_group")
        .agg(*_casualty_totals())
    )
    # Rank distinct counts instead of groups to keep each year's window partition small at any group cardinality.
    rank_window = Window.partitionBy("accident_year").orderBy(desc("collisions"))
    ranks = totals.groupBy("accident_year", "collisions").count()
    ranks = ranks.withColumn(
        "group_rank", (F.sum("count").over(rank_window) - col("count") + 1).cast("int")
    ).drop("count")
    return join_dimension(
        totals, ranks, ["accident_year", "collisions"], spread_by="vz_pcf_group"
    )


def build_weekday_hour_profile(
    police_reports: DataFrame, collision_reports: DataFrame
) -> DataFrame:
    """Count crime incidents and collisions by police district, weekday and hour."""
    incidents = get_latest_incidents(police_reports).select(
        "pd_district", combine_date_time("incident_date", "incident_time"), lit(False)
    )
    collisions = get_primary_reports(collision_reports).select(
        "police_district", convert("collision_datetime", "timestamp_ntz"), lit(True)
    )
    events = (
        incidents.union(collisions).toDF("district", "time", "is_collision").dropna()
    )
    weekday = weekday_name(col("time")).alias("day_of_week")
    hour = F.hour("time").alias("hour_of_day")
    return events.groupBy("district", weekday, hour).agg(
        count_if(~col("is_collision")).alias("incidents"),
        count_if("is_collision").alias("collisions"),
    )


def _get_geolocated_collisions(reports: DataFrame) -> DataFrame:
    return get_primary_reports(reports).filter(
        geo.is_valid_point("tb_latitude", "tb_longitude")
    )


def find_nearest_meters(
    reports: DataFrame, inventory: DataFrame, radius_m: float = 100.0
) -> DataFrame:
    """Return the nearest meter to each collision with valid coordinates, or null if none is within ``radius_m``.

    Ties within one millimetre are broken by the smallest meter id.
    """
    point = geo.position("tb_latitude", "tb_longitude").alias("point")
    collisions = materialize(
        _get_geolocated_collisions(reports).select(
            col("case_id").alias("point_id"), point
        )
    )
    meters = (
        latest_per_key(
            inventory.filter("objectid IS NOT NULL"), ["objectid"], ["row_id"]
        )
        .filter(geo.is_valid_point("latitude", "longitude"))
        .select(
            col("objectid").alias("site_id"),
            geo.position("latitude", "longitude").alias("site"),
        )
    )
    matched = collisions.join(
        find_nearest_sites(collisions, meters, radius_m, tie_m=0.001),
        "point_id",
        "left",
    )
    return matched.selectExpr(
        "point_id AS case_id", "site_id AS objectid", "distance_m"
    )


def find_hotspots(reports: DataFrame, min_collisions: int = 2) -> DataFrame:
    """Cluster grid cells with at least ``min_collisions`` into hotspots, connecting cells that share an edge or corner."""
    cells = materialize(
        _get_geolocated_collisions(reports)
        .groupBy(
            floor(col("tb_latitude") * CELLS_PER_DEGREE).alias("cell_y"),
            floor(col("tb_longitude") * CELLS_PER_DEGREE).alias("cell_x"),
        )
        .agg(count("*").alias("collisions"))
        .filter(col("collisions") >= min_collisions)
        .withColumn("node", col("cell_y") * _CELL_ROW_STRIDE + col("cell_x"))
    )
    forward_neighbours_sql = ", ".join(
        f"node + {offset}"
        for offset in (1, _CELL_ROW_STRIDE - 1, _CELL_ROW_STRIDE, _CELL_ROW_STRIDE + 1)
    )
    candidate_edges = cells.selectExpr(
        "node AS a", f"explode(array({forward_neighbours_sql})) AS b"
    )
    edges = candidate_edges.join(cells.selectExpr("node AS b"), "b", "semi")
    labelled_cells = cells.join(connected_components(edges), "node", "left")
    labelled_cells = materialize(
        labelled_cells.withColumn("component", coalesce("component", "node"))
    )
    hotspots = labelled_cells.groupBy("component").agg(
        F.min("cell_y").alias("hotspot_y"),
        min_by("cell_x", "node").alias("hotspot_x"),
        count("*").alias("hotspot_cells"),
        F.sum("collisions").alias("hotspot_collisions"),
    )
    return join_dimension(labelled_cells, hotspots, "component", spread_by="node").drop(
        "node", "component"
    )
