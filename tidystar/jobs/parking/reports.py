"""Meter count reports and meter identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tidystar.functions.codes import decode
from tidystar.functions.text import sql_literals, missing_to_null_sql
from tidystar.jobs.parking.cleaning import STREET_TYPES
from tidystar.operators.components import connected_components
from tidystar.operators.joins import join_dimension
from tidystar.operators.ranking import latest_per_key
from tidystar.plans.workspace import materialize

STATUS_COLUMNS = {
    "M": "active",
    "T": "temporarily_inactive",
    "P": "pay_by_plate",
    "L": "legislated",
    "U": "unmetered",
}


def count_meters_by_district_and_status(inventory: DataFrame) -> DataFrame:
    """Count meters by extract, management district and street type, with one column per status."""
    meters = latest_per_key(
        inventory.filter("objectid IS NOT NULL"), ["batch_date", "objectid"], ["row_id"]
    )
    street_type = decode("on_offstreet_type", STREET_TYPES).alias(
        "on_offstreet_type_desc"
    )
    return meters.groupBy("batch_date", "pm_district_id", street_type).agg(
        count("*").alias("meters"),
        *(
            expr(f"count_if(active_meter_flag = '{code}')").alias(name)
            for code, name in STATUS_COLUMNS.items()
        ),
        expr(
            f"count(*) - count_if(active_meter_flag IN ({sql_literals(STATUS_COLUMNS)}))"
        ).alias("unknown_status"),
        count_distinct("street_id").alias("street_count"),
    )


def build_meter_identity_groups(inventory: DataFrame) -> DataFrame:
    """Group the meter ids that ever shared a post or a parking space, directly or transitively.

    A replaced meter gets a new id on the old post, and posts and spaces get renumbered, so each connected component
    is one logical meter. Edges link each id to the minimum id of its post or space rather than linking all pairs.
    """
    meters = inventory.filter("objectid IS NOT NULL")
    unpivot_sql = f"stack(2, 'post', {missing_to_null_sql('post_id')}, 'space', string(parking_space_id)) AS (kind, place)"
    meter_places = materialize(
        meters.selectExpr("objectid AS a", unpivot_sql).dropna().distinct()
    )
    shared_places = (
        meter_places.groupBy("kind", "place")
        .agg(F.min("a").alias("b"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = (
        join_dimension(
            meter_places, shared_places, ["kind", "place"], how="inner", spread_by="a"
        )
        .filter("a != b")
        .select("a", "b")
    )
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = join_dimension(
        components, groups, "component", spread_by="node"
    ).withColumnRenamed("node", "objectid")
    return (
        meters.select("objectid")
        .distinct()
        .join(members, "objectid", "left")
        .selectExpr(
            "objectid",
            "coalesce(group_id, objectid) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
