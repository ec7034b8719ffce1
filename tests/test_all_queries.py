"""Test invariants that apply to every query in the catalog."""

import pyarrow.parquet as pq
import pytest

from tests.support import ALL_TABLES, create_arrow_table, assert_plan_scales
from tidystar.catalog import QUERIES

# These queries return a row per table, column, member or rule even when the input is empty.
FIXED_ROW_COUNT_QUERIES = {
    "social_raw_to_star",
    "audit_store_append",
    "audit_retention_purge",
    "traffic_cascade_delete",
    "all_models_constraint_report",
    "approx_column_cardinality",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, []), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables_and_avoids_cross_joins_and_row_udfs(
    spark, empty_dir, name
):
    result = QUERIES[name](spark, empty_dir)
    assert_plan_scales(result)
    assert bool(result.collect()) == (name in FIXED_ROW_COUNT_QUERIES)
