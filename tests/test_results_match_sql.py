"""Compare every query that can be expressed in SQL with its reference SQL, executed in DuckDB."""

from importlib import import_module

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_result,
    create_duckdb_connection,
    settings,
)
from tidystar.catalog import QUERIES

pytestmark = pytest.mark.usefixtures("checked_writes")


def _get_reference_sql(name: str) -> str | None:
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if _get_reference_sql(name)]


@pytest.fixture(scope="module")
def sample_database(sample_dir):
    return create_duckdb_connection(sample_dir)


@pytest.fixture(scope="module")
def awkward_database(awkward_dir):
    return create_duckdb_connection(awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, sample_database, name):
    assert_same_result(
        QUERIES[name](spark, sample_dir), sample_database.sql(_get_reference_sql(name))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_scale_plans_in_pacific_time(
    spark, awkward_dir, awkward_database, name
):
    with settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        assert_same_result(
            QUERIES[name](spark, awkward_dir),
            awkward_database.sql(_get_reference_sql(name)),
        )
