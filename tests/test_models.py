"""Tests for the stored table state after loads, merges and deletes, beyond the rows that their queries return."""

from datetime import datetime

import pytest

from tests.support import FEBRUARY, MARCH, create_df, rows, count_parquet_rows, values
from tidystar.jobs.crime import model as crime
from tidystar.jobs.parking import extracts, streets
from tidystar.jobs.parking import model as parking
from tidystar.jobs.social import stored_star
from tidystar.jobs.traffic import model as traffic
from tidystar.models.audit import LOAD_LOG
from tidystar.models.crime import CRIME_INCIDENTS, LOCATION
from tidystar.models.parking import (
    DISTRICT,
    METER_INVENTORY,
    OFF_STREET_PARKING,
    PARKING_METER,
    STREETS,
)
from tidystar.models.social import SOCIAL_SURVEY
from tidystar.models.traffic import (
    COLLISION,
    INVOLVED_PARTIES,
    TRAFFIC_CRASHES,
    TRAFFIC_MODEL,
)
from tidystar.operators import increments
from tidystar.operators.constraints import verify_keys
from tidystar.sources.store import TableStore
from tidystar.sources.tables import load

EARLY = datetime(2024, 1, 5)
LATE = datetime(2024, 2, 5)


def read_store_contents(store: TableStore, table_names=None) -> dict[str, list[tuple]]:
    snapshot = store.snapshot()
    return {
        name: rows(snapshot.read(name)) for name in table_names or snapshot.table_names
    }


def test_parking_load_populates_dimensions_and_quarantines_with_reasons(spark, store):
    meter = {"street_name": "ELM ST", "street_id": 5, "pm_district_id": 3}
    inventory_df = create_df(
        spark,
        METER_INVENTORY,
        meter | {"objectid": 2, "street_name": "ELM STREET", "street_num": " 120.0"},
        meter | {"objectid": 1, "active_meter_flag": "M   "},
        meter
        | {"objectid": 1, "active_meter_flag": "MT", "street_num": "14B", "osp_id": 8},
        {},
    )
    for _ in range(2):
        parking.load_parking_model(store, inventory_df)
    assert rows(store.read(PARKING_METER), "objectid", "street_num") == [
        (1, None),
        (2, 120),
    ]
    assert rows(store.read(STREETS)) == [(5, "ELM ST", None, None)]
    assert rows(store.read(DISTRICT)) == [(3, None)]
    assert rows(store.read(OFF_STREET_PARKING)) == []
    assert rows(store.read(parking.QUARANTINE), "row_id", "reasons") == [
        (3, "active_meter_flag: length,street_num: type"),
        (4, "objectid: required,street_name: required"),
    ]


def test_crime_load_quarantines_duplicates_and_logs_invalid_datetimes(spark, store):
    incidents_df = create_df(
        spark,
        CRIME_INCIDENTS,
        {"incident_num": "A1", "category": "x" * 101},
        {
            "incident_num": "a1 ",
            "incident_date": "02/30/2023",
            "incident_time": "10:00",
        },
        {"incident_num": "A1", "address": "ELM ST"},
        {"incident_date": "02/28/2023", "incident_time": "24:00"},
        {},
    )
    for _ in range(2):
        crime.load_crime_model(store, incidents_df)
    assert rows(store.read(LOCATION)) == [(1, None, None, None, None, None)]
    assert rows(store.read(crime.QUARANTINE), "row_id", "reasons") == [
        (1, "category: length"),
        (3, "incident_num: duplicate key"),
        (5, "incident_num: duplicate key"),
    ]
    assert rows(store.read(LOAD_LOG), "row_id", "bad_value") == [
        (2, "02/30/2023"),
        (4, "24:00"),
    ]


def test_traffic_load_keeps_and_logs_rows_with_invalid_values(spark, store):
    crashes_df = create_df(
        spark,
        TRAFFIC_CRASHES,
        {"case_id": 9, "party_at_fault": "1"},
        {
            "case_id": 9,
            "party_at_fault": "1.0",
            "offset_distance": "20 ft",
            "direction": "N" * 51,
        },
        {"weather_1": "Clear"},
    )
    traffic.load_traffic_model(store, crashes_df)
    assert rows(
        store.read("location"), "collision_id", "offset_distance", "direction"
    ) == [(1, None, "N" * 51)]
    assert rows(store.read(INVOLVED_PARTIES), "party_id", "party_at_fault") == [
        (1, 1),
        (2, 1),
    ]
    assert rows(store.read("weather")) == []
    assert values(store.read(traffic.QUARANTINE), "row_id") == [3]
    assert values(store.read(LOAD_LOG), "error_message") == [
        "direction: length",
        "offset_distance: type",
    ]


def test_merge_revisions_replaces_appends_or_ignores_rows(spark, store):
    def make_report(case_id, updated_at, party_type, **extra_fields):
        return {
            "case_id": case_id,
            "data_updated_at": updated_at,
            "party1_type": party_type,
            **extra_fields,
        }

    crashes_df = create_df(
        spark,
        TRAFFIC_CRASHES,
        make_report(30, EARLY, "replaced", weather_1="Rain"),
        make_report(20, None, "kept"),
        make_report(10, LATE, "current", weather_1="Fog"),
        make_report(30, LATE, "newer", batch_date=FEBRUARY),
        make_report(20, None, "added", batch_date=FEBRUARY),
        make_report(20, None, "kept", batch_date=MARCH),
        make_report(10, EARLY, "stale", batch_date=MARCH, weather_1="Snow"),
        make_report(10, None, "undated", batch_date=MARCH),
    )
    traffic.merge_revisions(store, crashes_df, increments=3)
    parties = rows(store.read(INVOLVED_PARTIES), "collision_id", "party1_type")
    assert parties == [(1, "newer"), (2, "added"), (2, "kept"), (3, "current")]
    assert rows(store.read("weather"), "collision_id", "weather_1") == [(3, "Fog")]


def test_merge_matches_full_load_and_delete_preserves_referential_integrity(
    spark, sample_dir, store, tmp_path
):
    table_names = [table.name for table in TRAFFIC_MODEL.tables]
    crashes_df = load(spark, sample_dir, TRAFFIC_CRASHES)
    merged_store = TableStore(spark, str(tmp_path / "merged"))
    traffic.load_traffic_model(store, crashes_df)
    traffic.merge_revisions(merged_store, crashes_df, increments=2)
    loaded_tables = read_store_contents(store, table_names)
    assert read_store_contents(merged_store, table_names) == loaded_tables

    traffic.delete_collisions(store, datetime(2023, 1, 1))
    verify_keys(store.snapshot(), TRAFFIC_MODEL)
    remaining_ids = set(values(store.read(COLLISION), "collision_id"))
    for name, remaining_rows in read_store_contents(store, table_names).items():
        assert remaining_rows == [
            row
            for row in loaded_tables[name]
            if row[name != COLLISION.name] in remaining_ids
        ]
    assert (
        values(traffic.delete_collisions(store, datetime(2023, 1, 1)), "rows_deleted")
        == [0] * 8
    )


@pytest.mark.parametrize(
    "merge, feed",
    [
        (extracts.merge_extracts, METER_INVENTORY),
        (stored_star.merge_answers, SOCIAL_SURVEY),
        (crime.merge_reports, CRIME_INCIDENTS),
        (traffic.merge_revisions, TRAFFIC_CRASHES),
    ],
    ids=["meters", "answers", "incidents", "collisions"],
)
def test_interrupted_and_replayed_merge_matches_single_run(
    spark, data_root, store, tmp_path, monkeypatch, merge, feed
):
    def fail_on_second_increment(tx, job, batches):
        if tx.progress(job):
            raise InterruptedError
        original_note_applied(tx, job, batches)

    feed_df = load(spark, str(data_root / "sf0.001"), feed)
    baseline_store = TableStore(spark, str(tmp_path / "at_once"))
    merge(baseline_store, feed_df)
    original_note_applied = increments.note_applied
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(increments, "note_applied", fail_on_second_increment)
        merge(store, feed_df, increments=3)
    merge(store, feed_df, increments=2)
    merge(store, feed_df)
    assert read_store_contents(store) == read_store_contents(baseline_store)


def test_merge_rejects_changed_batch_and_skips_replayed_batch(spark, store):
    def create_meters_df(*ids):
        return create_df(
            spark, METER_INVENTORY, *({"row_id": n, "objectid": n} for n in ids)
        )

    for replayed_ids in ([1, 2], [2, 1]):
        extracts.merge_extracts(store, create_meters_df(*replayed_ids))
    for changed_ids in ([1, 2, 3], [3, 4], [3]):
        with pytest.raises(increments.BatchChangedError, match="2024-01-01"):
            extracts.merge_extracts(store, create_meters_df(*changed_ids))
    assert values(store.read(extracts.CURRENT_METERS), "objectid") == [1, 2]


@pytest.mark.parametrize(
    "merge, feed, record",
    [
        (extracts.merge_extracts, METER_INVENTORY, lambda n: {"objectid": n}),
        (stored_star.merge_answers, SOCIAL_SURVEY, lambda n: {"user_id": n}),
        (crime.merge_reports, CRIME_INCIDENTS, lambda n: {"incident_num": str(n)}),
        (
            traffic.merge_revisions,
            TRAFFIC_CRASHES,
            lambda n: {"case_id": n, "weather_1": "Fair"},
        ),
    ],
    ids=["meters", "answers", "incidents", "collisions"],
)
def test_small_batch_has_bounded_write_amplification(spark, store, merge, feed, record):
    merge(store, create_df(spark, feed, *map(record, range(2000))))
    initial_row_count = count_parquet_rows(store.root)
    updates = (
        record(n) | {"row_id": 5000 + n, "batch_date": FEBRUARY}
        for n in range(0, 2000, 100)
    )
    merge(store, create_df(spark, feed, *updates))
    assert count_parquet_rows(store.root) - initial_row_count <= 4 * 20


def test_upsert_streets_persists_rows_and_is_idempotent(spark, sample_dir):
    store = TableStore.copy_of(spark, sample_dir, STREETS)
    inventory_df = load(spark, sample_dir, METER_INVENTORY)
    merged_df = streets.upsert_streets(store, inventory_df)
    assert set(values(streets.upsert_streets(store, inventory_df), "merge_action")) == {
        "unchanged"
    }
    assert rows(store.read(STREETS)) == rows(merged_df.drop("merge_action"))


def test_streets_remain_only_if_deletion_is_refused(spark, sample_dir):
    store = TableStore.copy_of(spark, sample_dir, STREETS)
    outcomes_df = streets.delete_unused_streets(
        store, load(spark, sample_dir, METER_INVENTORY)
    )
    assert values(store.read(STREETS), "street_id") == values(
        outcomes_df.filter("outcome = 'refused'"), "street_id"
    )
