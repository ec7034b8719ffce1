"""Report tests with hand-computed results, covering ties, nulls and boundary values. All rows are synthetic."""

from datetime import date, datetime

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    FEBRUARY,
    JANUARY,
    MARCH,
    create_df,
    rows,
    settings,
)
from tidystar.jobs.audit import reports as audit
from tidystar.jobs.audit.error_log import trace_errors
from tidystar.jobs.crime import reports as crime
from tidystar.jobs.inbox.runs import classify_redeliveries
from tidystar.jobs.parking import extracts
from tidystar.jobs.quality import checks
from tidystar.jobs.traffic.reports import find_hotspots
from tidystar.jobs.traffic.severity import score_severity
from tidystar.models.audit import (
    CATEGORIES,
    COLUMN_ERRORS,
    FILES,
    MESSAGES,
    RECORD_ERRORS,
    RUNS,
)
from tidystar.models.crime import CRIME_INCIDENTS
from tidystar.models.inbox import INBOX_FILES
from tidystar.models.parking import METER_INVENTORY
from tidystar.models.traffic import TRAFFIC_CRASHES


@pytest.fixture
def given(spark, checked_writes):
    """Yield a factory that builds a DataFrame from column names and tuples, with large-scale query plans enabled."""
    with settings(spark, LARGE_SCALE_CONF):
        yield lambda table, names, *records: create_df(
            spark, table, *(dict(zip(names.split(), row)) for row in records)
        )


def at(hour: int) -> datetime:
    return datetime(2024, 1, 1, hour)


def test_diff_extracts_detects_readded_meters_and_ignores_timestamps(given):
    inventory_df = given(
        METER_INVENTORY,
        "batch_date objectid cap_color post_id data_as_of",
        (JANUARY, 1, "Grey", None, at(1)),
        (JANUARY, 2, "Grey"),
        (FEBRUARY, 1, "overruled by the next row"),
        (FEBRUARY, 1, "Grey", None, at(2)),
        (FEBRUARY, None, "Grey"),
        (MARCH, 1, "grey", "P1"),
        (MARCH, 2, "Red"),
    )
    assert rows(extracts.diff_extracts(inventory_df)) == [
        (JANUARY, 1, "added", None),
        (JANUARY, 2, "added", None),
        (FEBRUARY, 2, "removed", None),
        (MARCH, 1, "changed", "cap_color,post_id"),
        (MARCH, 2, "added", None),
    ]


def test_status_history_orders_late_rows_and_treats_null_as_status(given):
    meter_rows = [
        (1, at(1), "M"),
        (1, at(3), "T"),
        (1, at(3), None),
        (1, at(4), "M"),
        (1, at(5), "M"),
        (1, at(2), "M"),
    ]
    other_rows = [(1, None, "U"), (None, at(1), "U"), (2, at(9), "M")]
    inventory_df = given(
        METER_INVENTORY,
        "objectid data_as_of active_meter_flag",
        *meter_rows,
        *other_rows
    )
    assert rows(extracts.build_status_history(inventory_df)) == [
        (1, at(1), at(3), "M", 2),
        (1, at(3), at(4), None, 1),
        (1, at(4), None, "M", 2),
        (2, at(9), None, "M", 1),
    ]


def test_identical_run_intervals_overlap_but_adjacent_and_empty_ones_do_not(given):
    intervals = [
        (1, 1, 1, 3),
        (2, 2, 1, 3),
        (3, 99, 2, 4),
        (4, 1, 4, 5),
        (5, 1, 2, 2),
        (6, 1, 3, 1),
    ]
    run_rows = (
        (run_id, file_id, at(start), at(end))
        for run_id, file_id, start, end in intervals
    )
    runs_df = given(
        RUNS,
        "processing_file_id file_id process_start_time process_end_time",
        *run_rows
    )
    files_df = given(FILES, "file_id file_name", (1, "a"), (2, "a"))
    assert rows(audit.overlapping_runs(runs_df, files_df)) == [
        (1, "a", 2, 1),
        (2, "a", 2, 1),
        (3, None, 2, 0),
    ]


def test_volume_anomalies_exclude_exactly_half_or_twice_the_baseline(given):
    counts = enumerate([100, 1000, 0, 10, 200, 75, 201, 99], 1)
    column_names = (
        "processing_file_id initial_count_of_records file_id process_start_time"
    )
    runs_df = given(
        RUNS, column_names, *((run_id, count, 1, at(0)) for run_id, count in counts)
    )
    anomalies_df = audit.detect_volume_anomalies(
        runs_df, given(FILES, "file_id file_name", (1, "a"))
    )
    assert rows(anomalies_df) == [
        (7, "a", 201, 100.0, "spike"),
        (8, "a", 99, 200.0, "drop"),
    ]


def test_path_is_retried_unless_latest_registration_has_processed_records(given):
    files_df = given(FILES, "file_id file_name", *enumerate("aaaabbcA", 1))
    outcomes = [
        (2, 5, 5),
        (3, 5, 0),
        (6, 5, 0),
        (6, 5, 5),
        (7, 0, 0),
        (7, 5, 0),
        (8, 0, 0),
    ]
    runs_df = given(
        RUNS, "file_id initial_count_of_records count_of_processed_records", *outcomes
    )
    assert rows(audit.find_paths_to_retry(files_df, runs_df)) == [
        ("A", 8, "nothing_read", None, 1),
        ("a", 4, "no_run", 2, 2),
        ("c", 7, "nothing_written", None, 1),
    ]


def test_trace_errors_requires_only_matching_record_and_run(given):
    traced_df = trace_errors(
        given(
            COLUMN_ERRORS,
            "record_id error_id",
            (1, 1),
            (1, 1),
            (2, 99),
            (3, 1),
            (4, 1),
            (99, 1),
        ),
        given(
            RECORD_ERRORS,
            "record_id processing_file_id",
            (1, 1),
            (2, 2),
            (3, 3),
            (4, 99),
        ),
        given(MESSAGES, "error_id error_message", (1, "age: range")),
        given(RUNS, "processing_file_id file_id", (1, 1), (2, 2), (3, 99)),
        given(FILES, "file_id file_category_id file_name", (1, 1, "a"), (2, 99, "b")),
        given(CATEGORIES, "file_category_id file_category_name", (1, "Survey")),
    )
    assert rows(
        traced_df, "record_id", "error_message", "file_name", "file_category_name"
    ) == [
        (1, "age: range", "a", "Survey"),
        (2, None, "b", None),
        (3, "age: range", None, None),
    ]


def test_redelivery_is_compared_with_last_non_null_content(given):
    deliveries = [
        (1, "a", 3, "x\n"),
        (2, "a", 1, "x\n"),
        (3, "a", 2, None),
        (4, "a", 3, "x\r\n"),
        (5, "a", 4, ""),
    ]
    deliveries += [(6, "b", 1, None), (7, "b", 2, "")]
    records = (
        (delivery_id, path, at(hour), text)
        for delivery_id, path, hour, text in deliveries
    )
    assert rows(
        classify_redeliveries(
            given(INBOX_FILES, "delivery_id file_path arrived_at csv_text", *records)
        )
    ) == [
        (1, "a", 2, "same"),
        (2, "a", None, "first"),
        (3, "a", 2, "missing"),
        (4, "a", 1, "changed"),
        (5, "a", 4, "changed"),
        (6, "b", None, "missing"),
        (7, "b", None, "first"),
    ]


def test_top_locations_use_latest_report_and_break_ties_by_arrival_order(given):
    incidents_df = given(
        CRIME_INCIDENTS,
        "incident_num pd_district address category",
        ("a", "NORTH", "moved away", "THEFT"),
        ("A ", "NORTH", "Z ST", "THEFT"),
        ("b", "NORTH", "B ST", None),
        ("c", "NORTH", "B ST", None),
        ("d", "NORTH", "Z ST", "ARSON"),
        ("e", "NORTH", "C ST", "THEFT"),
        ("f", "NORTH", None, "THEFT"),
        ("g", None, "C ST", "THEFT"),
        (None, "NORTH", "C ST", "THEFT"),
    )
    assert rows(
        crime.get_top_locations(incidents_df, top=2).drop("latitude", "longitude")
    ) == [
        ("NORTH", 1, "Z ST", 2, 0.4, "ARSON"),
        ("NORTH", 2, "B ST", 2, 0.4, None),
    ]


def test_reporting_delay_uses_first_report_and_whole_months(given):
    incidents_df = given(
        CRIME_INCIDENTS,
        "incident_num incident_date batch_date",
        ("a", "01/31/2024", MARCH),
        ("A", "01/31/2024", FEBRUARY),
        ("b", "01/01/2024", date(2024, 1, 31)),
        ("c", "02/30/2024", MARCH),
        (None, "01/05/2024", MARCH),
    )
    assert rows(crime.compute_reporting_delays(incidents_df)) == [
        (JANUARY, 0, 1, 0.5),
        (JANUARY, 1, 1, 1.0),
    ]


def test_hotspots_connect_diagonally_but_not_through_sparse_cells(given):
    dense_points = [(-0.0005, 0.0005), (0.0005, -0.0005), (0.0025, -0.0005)]
    points = [*dense_points, (0.0, 0.0), (91.0, 1.0), (None, 1.0)] * 2 + [
        (0.0015, -0.0005)
    ]
    cases = ((case_id, *point) for case_id, point in enumerate(points))
    hotspots_df = find_hotspots(
        given(TRAFFIC_CRASHES, "case_id tb_latitude tb_longitude", *cases)
    )
    assert rows(hotspots_df) == [
        (-1, 0, 2, -1, 0, 2, 4),
        (0, -1, 2, -1, 0, 2, 4),
        (2, -1, 2, 2, -1, 1, 2),
    ]


def test_unique_key_allows_one_null_and_primary_key_allows_none(given):
    incidents_df = given(CRIME_INCIDENTS, "incident_num", ["a"], [" a"], ["A "], [None])
    violations_df = checks.find_duplicate_keys(
        incidents_df, CRIME_INCIDENTS, ["incident_num"], is_primary=False
    )
    assert rows(violations_df.drop("table_name")) == [
        (1, "duplicate_key", 2, 1),
        (3, "duplicate_key", 2, 1),
    ]

    meters_df = given(
        METER_INVENTORY,
        "objectid batch_date",
        (1, JANUARY),
        (1, MARCH),
        (None, MARCH),
        (None, MARCH),
    )
    violations_df = checks.find_duplicate_keys(
        meters_df, METER_INVENTORY, ["objectid", "batch_date"], is_primary=True
    )
    assert rows(violations_df.drop("table_name")) == [
        (3, "null_key", None, None),
        (4, "null_key", None, None),
    ]


def test_boundary_coordinates_are_usable(given):
    points = [
        (90.0, -180.0),
        (0.0, 1.0),
        (0.0, 0.0),
        (None, 500.0),
        (-122.0, 37.0),
        (91.0, 91.0),
    ]
    incidents_df = given(CRIME_INCIDENTS, "latitude longitude", *points)
    summary_df = checks.summarize_coordinate_quality(
        incidents_df, CRIME_INCIDENTS, "latitude", "longitude"
    )
    assert rows(summary_df, "first_row_id", "verdict", "row_count") == [
        (1, "usable", 2),
        (3, "placeholder", 1),
        (4, "missing", 1),
        (5, "swapped", 1),
        (6, "out_of_range", 1),
    ]


def test_severity_distinguishes_null_from_null_string_and_ignores_unseen_categories(
    given,
):
    cases = [(1, None, "Fatal"), (2, "null", "Minor"), (3, "unseen", None)]
    scored_df = score_severity(
        given(TRAFFIC_CRASHES, "case_id lighting collision_severity", *cases)
    )
    severe, minor, unseen = (probability for *_, probability in rows(scored_df))
    assert severe > 0.9 and (minor, unseen) == pytest.approx(
        (1 - severe, 0.5), abs=1e-5
    )
