"""End-to-end test of a multi-split feed, from CSV export to star schema. The survey answers are synthetic."""

from tests.support import get_physical_plan, rows, settings, count_shuffled_rows
from tidystar.jobs.social import star
from tidystar.models.social import SOCIAL_SURVEY
from tidystar.plans.workspace import materialize
from tidystar.sources import csv

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "200k",
    "spark.sql.adaptive.enabled": "false",
}


def test_large_feed_loads_into_star_schema_without_shuffling_single_line_records(
    spark, store, monkeypatch
):
    def capture_plan_and_write(df, path):
        plans.append(get_physical_plan(df))
        return original_write_csv(df, path)

    original_write_csv, plans = csv.write_csv, []
    monkeypatch.setattr(csv, "write_csv", capture_plan_and_write)
    answers_df = spark.range(4000, numPartitions=1).selectExpr(
        "id AS row_id",
        "30L AS age",
        "if(id % 4 = 0, 'Other', 'Female') AS gender",
        "'India' AS country",
        "'TikTok' AS primary_platform",
        r"if(id % 500 = 0, 'two\nlines', sha2(string(id), 256)) AS primary_goal",
    )
    with settings(spark, SMALL_SPLITS):
        source = csv.export_csv(materialize(answers_df), SOCIAL_SURVEY)
        assert "Exchange" not in plans[0]
        assert 0 < count_shuffled_rows(csv.read_csv(spark, source)) <= 16
        gender_counts_df = star.count_facts_by_member(
            star.raw_to_star(spark, source, store)
        ).filter("ref_table = 'gender_ref'")
        assert rows(gender_counts_df, "member_id", "member_name", "fact_rows") == [
            (1, "Other", 1000),
            (2, "Female", 3000),
        ]
