"""Keep the street dimension in sync with the meters that reference it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, expr

from tidystar.models.parking import STREET_ATTRIBUTES, STREETS
from tidystar.operators.ranking import first_per_key
from tidystar.plans.workspace import materialize
from tidystar.sources.store import TableStore


def find_attribute_conflicts(inventory: DataFrame) -> DataFrame:
    """Find street attributes with conflicting values across meter rows; a load keeps only one of the values."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in STREET_ATTRIBUTES)
    unpivoted_df = inventory.selectExpr(
        "street_id",
        f"stack({len(STREET_ATTRIBUTES)}, {stack_args}) AS (column_name, value)",
    )
    return (
        unpivoted_df.dropna()
        .groupBy("street_id", "column_name", "value")
        .agg(count("*").alias("rows"))
        .groupBy("street_id", "column_name")
        .agg(
            count("*").alias("distinct_values"),
            expr("min(struct(-rows, value)).value").alias("top_value"),
            F.max("rows").alias("top_rows"),
            expr("sum(rows) - max(rows)").alias("other_rows"),
        )
        .filter("distinct_values > 1")
    )


def upsert_streets(store: TableStore, inventory: DataFrame) -> DataFrame:
    """Upsert each street from the latest extract that contains it. Streets absent from the source are retained.

    Returns every street with its ``merge_action``. Only inserted and updated streets are written.
    """
    attributes_sql = f"struct({', '.join(STREET_ATTRIBUTES)})"
    valid_df = inventory.dropna(subset=["street_id", "street_name", "objectid"])
    latest_df = first_per_key(
        valid_df, ["street_id"], [desc("batch_date"), "objectid", desc("row_id")]
    )
    action_sql = "CASE WHEN old IS NULL THEN 'inserted' WHEN new != old THEN 'updated' ELSE 'unchanged' END"
    with store.transaction() as tx:
        merged_df = materialize(
            tx.read(STREETS)
            .selectExpr("street_id", f"{attributes_sql} AS old")
            .join(
                latest_df.selectExpr("street_id", f"{attributes_sql} AS new"),
                "street_id",
                "full",
            )
            .selectExpr(
                "street_id",
                "coalesce(new, old) AS street",
                f"{action_sql} AS merge_action",
            )
            .select("street_id", "street.*", "merge_action")
        )
        tx.delete(
            STREETS, merged_df.filter("merge_action = 'updated'").select("street_id")
        )
        tx.append(
            STREETS,
            merged_df.filter("merge_action != 'unchanged'").drop("merge_action"),
        )
    return merged_df


def delete_unused_streets(store: TableStore, inventory: DataFrame) -> DataFrame:
    """Delete streets that no meter row references, and return every street with its reference counts and outcome."""
    reference_counts = inventory.groupBy("street_id").agg(
        count("*").alias("blocking_rows"),
        count_distinct("objectid").alias("blocking_meters"),
    )
    with store.transaction() as tx:
        outcomes = materialize(
            tx.read(STREETS)
            .select("street_id", "street_name")
            .join(reference_counts, "street_id", "left")
            .fillna(0, ["blocking_rows", "blocking_meters"])
            .withColumn("outcome", expr("if(blocking_rows = 0, 'deleted', 'refused')"))
        )
        tx.delete(STREETS, outcomes.filter("outcome = 'deleted'").select("street_id"))
    return outcomes
