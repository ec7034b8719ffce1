"""An exact geospatial nearest-neighbour join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, struct

from tidystar.functions.geo import (
    AXES,
    cells_within,
    distance_m,
    distance_to_box_m,
    grid_cell,
)
from tidystar.operators.columns import union_all
from tidystar.operators.joins import join_dimension
from tidystar.plans.workspace import materialize

MAX_SITES_PER_CELL = 64
_CUTS_PER_AXIS = 4


def find_nearest_sites(
    points: DataFrame, sites: DataFrame, radius_m: float, tie_m: float
) -> DataFrame:
    """Match each of ``points (point_id, point)`` to the nearest of ``sites (site_id, site)`` within ``radius_m``.

    Both inputs use positions from :func:`tidystar.functions.geo.position`. The result has ``point_id``, the minimum
    ``distance_m``, and the smallest ``site_id`` within ``tie_m`` of that distance. Unmatched points are dropped.

    Each point is joined only to sites in nearby, sparse grid cells. Dense cells are subdivided, and subcells that
    cannot contain the point's match are pruned. This avoids a Cartesian product in areas with many points and
    many sites.
    """
    cell_size_m = 2.0 * radius_m
    distinct_sites = sites.groupBy("site").agg(F.min("site_id").alias("site_id"))
    sites = materialize(
        distinct_sites.withColumn("cell", grid_cell("site", cell_size_m))
    )
    probes = points.select(
        "point_id",
        "point",
        explode(cells_within("point", cell_size_m, radius_m)).alias("cell"),
    )

    pairs = []
    while cell_size_m > tie_m:
        dense_cells = (
            sites.groupBy("cell")
            .count()
            .filter(col("count") > MAX_SITES_PER_CELL)
            .select("cell")
        )
        if dense_cells.isEmpty():
            break
        dense_cells = materialize(dense_cells)
        cell_size_m = cell_size_m / _CUTS_PER_AXIS
        pairs.append(
            _join_on_cell(
                probes,
                join_dimension(
                    sites, dense_cells, "cell", how="anti", spread_by="site_id"
                ),
            )
        )
        dense_cell_sites = join_dimension(
            sites, dense_cells, "cell", how="semi", spread_by="site_id"
        )
        dense_cell_sites = materialize(
            dense_cell_sites.withColumn("part", grid_cell("site", cell_size_m))
        )
        probes = materialize(
            _expand_to_candidate_subcells(probes, dense_cell_sites, radius_m, tie_m)
        )
        sites = dense_cell_sites.selectExpr("site", "site_id", "part AS cell")
    pairs.append(_join_on_cell(probes, sites))

    candidates = union_all(pairs).select(
        "point_id", "site_id", distance_m("point", "site").alias("distance_m")
    )
    return (
        candidates.filter(col("distance_m") <= radius_m)
        .withColumn("nearest", F.min("distance_m").over(Window.partitionBy("point_id")))
        .filter(col("distance_m") <= col("nearest") + tie_m)
        .groupBy("point_id")
        .agg(F.min("site_id").alias("site_id"), F.min("distance_m").alias("distance_m"))
    )


def _join_on_cell(probes: DataFrame, cell_contents: DataFrame) -> DataFrame:
    return join_dimension(
        probes, cell_contents, "cell", how="inner", spread_by="point_id"
    )


def _expand_to_candidate_subcells(
    probes: DataFrame, sites: DataFrame, radius_m: float, tie_m: float
) -> DataFrame:
    """Expand probes to subcells, pruning those whose bounding box is farther away than the nearest known site."""
    subcells = sites.groupBy("cell", "part").agg(
        struct(*(F.min(f"site.{axis}").alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(f"site.{axis}").alias(axis) for axis in AXES)).alias("high"),
        F.min("site").alias("site"),
    )
    upper_bound_m = F.min(distance_m("point", "site")).over(
        Window.partitionBy("point_id")
    )
    return (
        _join_on_cell(probes, subcells)
        .withColumn("bound", least(upper_bound_m, lit(radius_m)) + tie_m)
        .filter(distance_to_box_m("point", "low", "high") <= col("bound"))
        .selectExpr("point_id", "point", "part AS cell")
    )
