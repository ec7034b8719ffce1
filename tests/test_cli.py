import pytest

from tests.support import values
from tidystar import cli
from tidystar.catalog import QUERIES
from tidystar.models.audit import CATEGORIES, RUNS
from tidystar.models.parking import METER_INVENTORY


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_query_writes_parquet_output(spark, sample_dir, tmp_path):
    cli.main(
        ["query", "category_lookup", sample_dir, "--output", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0


def test_cleans_files_and_purges_audit_runs(store, tmp_path):
    source_path = tmp_path / "raw" / "mini.csv"
    source_path.parent.mkdir()
    source_path.write_text("Age,Gender\n33,Female\n")
    cli.main(["clean-social", str(source_path), "--store", store.root])
    cli.main(["clean", str(source_path), "--store", store.root, "--category", "Trial"])
    assert values(store.read(CATEGORIES), "file_category_name") == [
        "SocialMedia",
        "Trial",
    ]
    cli.main(["purge-audit", "--store", store.root, "--before", "2999-01-01"])
    assert store.read(RUNS).count() == 0


@pytest.mark.parametrize(
    "command, source, table",
    [
        ("load-parking", "meter_inventory.parquet", "parking_meter"),
        ("merge-parking", "meter_inventory.parquet", "current_meters"),
        ("watch-casualties", "traffic_crashes.*", "daily_casualties"),
    ],
)
def test_command_loads_feed_into_store(data_root, store, command, source, table):
    cli.main([command, str(data_root / "sf0.001" / source), "--store", store.root])
    assert store.read(table).count() > 0


@pytest.mark.parametrize(
    "command",
    [
        "watch-police {data}/crime_incidents.* {out} --checkpoint {out}_progress",
        "watch-retries {data}/audit_runs.* {data}/audit_files.parquet --store {out}",
        "watch-errors {data}/audit_runs.* {data}/audit_record_errors.* --store {out}",
    ],
)
def test_stream_processes_available_data_and_stops(data_root, tmp_path, command):
    cli.main(
        [
            arg.format(data=data_root / "sf0.001", out=tmp_path / "out")
            for arg in command.split()
        ]
    )
    assert list((tmp_path / "out").rglob("*.parquet"))


def test_landed_meter_files_are_cleaned(store, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "meters.csv").write_text(
        ",".join(METER_INVENTORY.columns) + "\n1,2024-01-01\n"
    )
    cli.main(
        [
            "watch-parking",
            str(tmp_path / "raw"),
            str(tmp_path / "clean"),
            "--store",
            store.root,
        ]
    )
    assert values(store.read(RUNS), "count_of_processed_records") == [1]
