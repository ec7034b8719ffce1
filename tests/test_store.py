from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    LARGE_SCALE_CONF,
    create_df,
    get_physical_plan,
    rows,
    settings,
    values,
)
from tidystar.models.audit import AUDIT_MODEL, FILES
from tidystar.models.spec import Field, Table
from tidystar.operators.joins import join_dimension
from tidystar.plans.concurrency import run_concurrently
from tidystar.plans.sizing import fits_broadcast
from tidystar.plans.workspace import materialize, scratch_scope
from tidystar.sources import jdbc
from tidystar.sources.store import ConcurrentWriteError, SchemaMismatchError, TableStore

ITEMS = Table("items", (Field("id", "bigint"), Field("name")), ("id",))
OTHERS = Table("others", ITEMS.fields, ("id",))


def items(spark, *ids):
    return create_df(
        spark, ITEMS, *({"id": n, "name": f"item {n}"} for n in ids)
    ).coalesce(1)


def test_unwritten_table_is_empty(store):
    assert rows(store.read(ITEMS)) == []
    assert store.read(ITEMS).dtypes == [("id", "bigint"), ("name", "string")]
    assert store.snapshot().latest_id(ITEMS) == 0


def test_append_keeps_duplicates_and_matches_columns_by_name(spark, store):
    for batch_df in (items(spark, 1, 7), items(spark, 7).select("name", "id")):
        with store.transaction() as tx:
            tx.append(ITEMS, batch_df)
    reopened_store = TableStore(spark, store.root)
    assert values(reopened_store.read("items"), "id") == [1, 7, 7]
    assert reopened_store.snapshot().latest_id(ITEMS) == 7


@pytest.mark.parametrize(
    "columns", [["id"], ["id", "name", "1 AS extra"], ["int(id) AS id", "name"]]
)
def test_append_rejects_schema_mismatch(spark, store, columns):
    with pytest.raises(SchemaMismatchError), store.transaction() as tx:
        tx.append(ITEMS, items(spark, 1).selectExpr(*columns))


def test_failed_transaction_commits_nothing(spark, store):
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "id", "if(id = 7, raise_error('stop'), 'x') AS name"
    )
    with pytest.raises(Exception, match="stop"), store.transaction() as tx:
        tx.append(ITEMS, items(spark, 1))
        tx.note_progress("job", 1)
        assert tx.read(ITEMS).count() == 1 and store.read(ITEMS).count() == 0
        tx.append(OTHERS, failing_df)
    assert (
        store.snapshot().table_names == [] and store.snapshot().progress("job") is None
    )


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as outer_tx:
        outer_tx.append(ITEMS, items(spark, 1))
        with store.transaction() as inner_tx:
            inner_tx.append(ITEMS, items(spark, 2))
    assert values(store.read(ITEMS), "id") == [2]


@pytest.mark.parametrize("plans", [{}, LARGE_SCALE_CONF], ids=["small", "large"])
def test_table_is_rewritten_only_when_deleted_fraction_is_high(spark, tmp_path, plans):
    store = TableStore(spark, str(tmp_path / "a store + 100%"))
    with store.transaction() as tx:
        original_files = tx.append(
            ITEMS, items(spark, 1, 2, *range(10, 20))
        ).inputFiles()
        tx.append(ITEMS, items(spark, 3, 4, None))
    pre_delete_df = store.read(ITEMS)
    with settings(spark, plans), store.transaction() as tx:
        assert rows(tx.delete(ITEMS, items(spark).select("id"))) == []
        deleted_df = tx.delete(ITEMS, items(spark, 3, None, 99).select("id"))
    assert values(deleted_df, "id") == [None, 3]
    assert values(store.read(ITEMS), "id") == [1, 2, 4, *range(10, 20)]
    assert set(original_files) < set(store.read(ITEMS).inputFiles())
    assert pre_delete_df.count() == 15

    with settings(spark, plans), store.transaction() as tx:
        tx.append(ITEMS, items(spark, 3))
        deleted_df = tx.delete(ITEMS, items(spark, 3, *range(10, 20)).select("id"))
    assert values(deleted_df, "id") == [3, *range(10, 20)] and values(
        store.read(ITEMS), "id"
    ) == [1, 2, 4]
    assert set(original_files).isdisjoint(store.read(ITEMS).inputFiles())


def test_small_deletes_are_compacted_into_one_delete_list(spark, store, monkeypatch):
    monkeypatch.setattr("tidystar.sources.store.MOST_DELETE_LISTS", 1)
    with store.transaction() as tx:
        tx.append(ITEMS, items(spark, *range(20)))
        for item_id in range(2):
            tx.delete(ITEMS, items(spark, item_id).select("id"))
    assert (
        values(store.read(ITEMS), "id") == list(range(2, 20))
        and len(store.read(ITEMS).inputFiles()) == 2
    )


@pytest.mark.parametrize("deleted_rows, is_broadcast", [(10, True), (20_000, False)])
def test_only_small_delete_lists_are_broadcast(
    spark, store, deleted_rows, is_broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        with store.transaction() as tx:
            tx.append(ITEMS, spark.range(100_000).selectExpr("id", "'item' AS name"))
            deleted_df = tx.delete(ITEMS, spark.range(deleted_rows))
        for result, expected_count in (
            (deleted_df, deleted_rows),
            (store.read(ITEMS), 100_000 - deleted_rows),
        ):
            assert ("Broadcast" in get_physical_plan(result)) == is_broadcast
            assert result.count() == expected_count


@pytest.mark.parametrize("key_count, is_broadcast", [(5_000, True), (30_000, False)])
def test_large_key_set_is_not_broadcast_despite_small_file_size(
    spark, key_count, is_broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        keys_df = materialize(spark.range(key_count))
        matched_df = join_dimension(
            spark.range(100_000),
            keys_df,
            "id",
            how="semi",
            null_safe=True,
            spread_by=None,
        )
        assert (
            fits_broadcast(keys_df)
            and ("Broadcast" in get_physical_plan(matched_df)) == is_broadcast
        )
        assert matched_df.count() == key_count


def test_scratch_scope_removes_intermediate_tables_and_keeps_result(spark):
    with scratch_scope(spark):
        [temp_df] = run_concurrently(spark, lambda: materialize(items(spark, 1)))
        result = materialize(temp_df, outlive_scope=True)
    assert not Path(
        temp_df.inputFiles()[0].removeprefix("file://")
    ).exists() and values(result, "id") == [1]


def test_compaction_preserves_rows(spark, store):
    with store.transaction() as tx:
        for item_id in range(3):
            tx.append(ITEMS, items(spark, item_id))
    store.compact(ITEMS.name)
    assert (
        values(store.read(ITEMS), "id") == [0, 1, 2]
        and len(store.read(ITEMS).inputFiles()) == 1
    )


def test_store_copy_does_not_modify_source_files(spark, tmp_path):
    items(spark, 1, 2).write.parquet(str(tmp_path / "items.parquet"))
    original_contents = {path: path.read_bytes() for path in tmp_path.rglob("part-*")}
    store_copy = TableStore.copy_of(spark, str(tmp_path), ITEMS)
    with store_copy.transaction() as tx:
        tx.delete(ITEMS, items(spark, 1).select("id"))
        tx.replace(ITEMS, tx.read(ITEMS).union(items(spark, 3)))
    assert values(store_copy.read(ITEMS), "id") == [2, 3]
    assert {
        path: path.read_bytes() for path in tmp_path.rglob("part-*")
    } == original_contents


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_settings), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        [file_uri] = materialize(items(spark, 1)).inputFiles()
    assert tmp_path in Path(file_uri.removeprefix("file://")).parents


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]


def test_model_levels_are_in_dependency_order():
    assert [[table.name for table in level] for level in AUDIT_MODEL.levels()] == [
        ["audit_categories", "audit_messages"],
        ["audit_files"],
        ["audit_runs"],
        ["audit_record_errors"],
        ["audit_column_errors"],
    ]


def test_jdbc_options_set_column_lengths_and_partition_bounds():
    assert (
        jdbc.build_write_options(FILES)["createTableColumnTypes"]
        == "file_name VARCHAR(255)"
    )
    assert "createTableColumnTypes" not in jdbc.build_write_options(ITEMS)
    read_options = jdbc.build_read_options(FILES, 5, 9, connections=2)
    assert [
        read_options[key] for key in ("partitionColumn", "lowerBound", "upperBound")
    ] == ["file_id", "5", "10"]


def test_export_model_writes_parent_tables_first(store, monkeypatch):
    # No database connection is opened: the URL is fake, and the patched writer only records its calls.
    writes = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer, **options: writes.append(options)
    )
    jdbc.export_model(store.snapshot(), AUDIT_MODEL, {"url": "jdbc:example:audit"})
    assert [write["dbtable"] for write in writes] == [
        table.name for table in AUDIT_MODEL.tables
    ]
    assert {(write["format"], write["mode"]) for write in writes} == {
        ("jdbc", "append")
    }
