import json
import math
from datetime import datetime

import pytest

from tests.support import (
    FEBRUARY,
    JANUARY,
    create_duckdb_connection,
    create_df,
    rows,
    values,
)
from tidystar.catalog import QUERIES
from tidystar.jobs.audit import categories, error_log, upkeep
from tidystar.jobs.social import validation
from tidystar.jobs.social.sql import VALIDATE_SURVEY_ROWS
from tidystar.models.audit import (
    AUDIT_MODEL,
    CATEGORIES,
    COLUMN_ERRORS,
    FILES,
    MESSAGES,
    RECORD_ERRORS,
    RUNS,
)
from tidystar.models.inbox import INBOX_FILES
from tidystar.models.social import SOCIAL_SURVEY
from tidystar.operators.constraints import orphan_keys, verify_keys
from tidystar.sources.csv import read_csv, write_csv
from tidystar.sources.store import TableStore
from tidystar.sources.tables import load

VALID_ANSWER = {"daily_social_media_hrs": 1.0, "age": 30, "gender": "Male"}
ANSWERS = [
    VALID_ANSWER,
    VALID_ANSWER,
    {"gender": "Other12", "age": 30},
    VALID_ANSWER | {"age": -1},
]


@pytest.fixture
def trail(spark, sample_dir) -> TableStore:
    return TableStore.copy_of(spark, sample_dir, *AUDIT_MODEL.tables)


@pytest.fixture
def deliver(spark, tmp_path):
    def write_survey_csv(*answers) -> str:
        source_path = str(tmp_path / "raw" / "answers.csv")
        write_csv(create_df(spark, SOCIAL_SURVEY, *answers), source_path)
        return source_path

    return write_survey_csv


def find_orphan_keys(store: TableStore) -> set[tuple]:
    foreign_keys = [
        (table, key) for table in AUDIT_MODEL.tables for key in table.foreign_keys
    ]
    return {
        (table.name, key.column, row[0])
        for table, key in foreign_keys
        for row in orphan_keys(
            store.read(table), store.read(key.parent), key.column
        ).collect()
    }


def read_clean_row_ids(spark, tmp_path) -> list[int]:
    return values(
        read_csv(
            spark,
            str(tmp_path / "clean" / "processed_answers.csv"),
            SOCIAL_SURVEY.types,
        ),
        "row_id",
    )


def test_get_or_create_categories_is_idempotent(spark, sample_dir, trail):
    inbox = load(spark, sample_dir, INBOX_FILES)
    first, second = (
        categories.get_or_create_categories(trail, inbox) for _ in range(2)
    )
    assert rows(first.drop("is_new")) == rows(second.drop("is_new"))
    assert any(values(first, "is_new")) and not any(values(second, "is_new"))


def test_register_deliveries_preserves_existing_files(spark, sample_dir, trail):
    existing_files = rows(trail.read(FILES))
    registered = categories.register_deliveries(
        trail, load(spark, sample_dir, INBOX_FILES)
    )
    assert rows(trail.read(FILES)) == existing_files + rows(registered, *FILES.columns)


def test_category_merge_is_persisted_and_idempotent(trail):
    orphans_before = find_orphan_keys(trail)
    merged = categories.merge_duplicate_categories(trail)
    assert any(values(merged, "moved"))
    assert rows(trail.read(FILES)) == rows(merged, *FILES.columns)
    names = [
        name.rstrip().lower()
        for name in values(trail.read(CATEGORIES), "file_category_name")
    ]
    assert len(names) == len(set(names))
    assert find_orphan_keys(trail) == orphans_before
    assert not any(values(categories.merge_duplicate_categories(trail), "moved"))


def test_purge_creates_no_orphans_and_is_idempotent(trail):
    orphans_before = find_orphan_keys(trail)
    assert (
        min(values(upkeep.purge_runs(trail, datetime(2023, 1, 1)), "rows_deleted")) > 0
    )
    assert find_orphan_keys(trail) <= orphans_before
    assert (
        values(upkeep.purge_runs(trail, datetime(2023, 1, 1)), "rows_deleted")
        == [0] * 4
    )


def test_update_error_counts_preserves_other_columns(trail):
    count_columns = ("count_of_error_records", "count_of_distinct_errors")
    rows_before = rows(trail.read(RUNS).drop(*count_columns))
    error_log.update_error_counts(trail)
    assert rows(trail.read(RUNS).drop(*count_columns)) == rows_before


def test_empty_audit_trail_summary_has_zero_counts(store):
    assert {row[1:] for row in rows(upkeep.summarize_trail(store.snapshot()))} == {
        (0, 0, 0)
    }


def test_logged_records_match_source_rows(spark, either_dir):
    db = create_duckdb_connection(either_dir)
    invalid_rows = db.sql(
        f"""SELECT * EXCLUDE (batch_date) FROM social_survey
        WHERE row_id IN (SELECT row_id FROM ({VALIDATE_SURVEY_ROWS}) WHERE error_count > 0) ORDER BY row_id"""
    )
    [(max_record_id,)] = db.sql(
        "SELECT max(record_id) FROM audit_record_errors"
    ).fetchall()
    logged_rows = rows(QUERIES["record_error_log"](spark, either_dir))
    assert [
        (row_id, record_id, json.loads(record_json))
        for row_id, record_id, _, record_json in logged_rows
    ] == [
        (
            row[0],
            record_id,
            dict(
                zip(
                    invalid_rows.columns[1:],
                    ("Infinity" if v == math.inf else v for v in row[1:]),
                )
            ),
        )
        for record_id, row in enumerate(invalid_rows.fetchall(), max_record_id + 1)
    ]


def test_crashed_run_id_is_not_reused(spark, store):
    with store.transaction() as tx:
        tx.append(RUNS, create_df(spark, RUNS, {"processing_file_id": 4}))
        tx.append(
            RECORD_ERRORS,
            create_df(spark, RECORD_ERRORS, {"record_id": 20, "processing_file_id": 9}),
        )
    validation.log_invalid_responses(store, create_df(spark, SOCIAL_SURVEY, *ANSWERS))
    assert rows(store.read(RECORD_ERRORS), "record_id", "processing_file_id") == [
        (20, 9),
        (21, 10),
        (22, 10),
    ]


@pytest.mark.parametrize(
    "quarantine, clean, held", [(True, [1, 2], [3, 4]), (False, [1, 2, 3, 4], [])]
)
def test_validated_load_logs_record_and_column_errors(
    spark, store, deliver, tmp_path, quarantine, clean, held
):
    counts = validation.load_validated(
        spark, deliver(*ANSWERS), store, quarantine=quarantine
    )
    assert rows(counts) == [(JANUARY, 4, len(clean), 2, 3, 3, 3)]
    assert read_clean_row_ids(spark, tmp_path) == clean
    assert values(store.read(validation.QUARANTINE), "row_id") == held
    assert rows(
        store.read(COLUMN_ERRORS).join(store.read(MESSAGES), "error_id"),
        "record_id",
        "error_message",
    ) == [
        (1, "daily_social_media_hrs: required"),
        (1, "gender: allowed value"),
        (2, "age: range"),
    ]
    assert rows(store.read(RUNS), "count_of_processed_records", "run_status") == [
        (len(clean), "succeeded")
    ]
    verify_keys(store.snapshot(), AUDIT_MODEL)


def test_validated_load_restart_creates_no_duplicates(
    spark, store, deliver, tmp_path, monkeypatch
):
    validation.load_validated(spark, deliver(*ANSWERS), store)
    source_path = deliver(
        *ANSWERS, *(answer | {"batch_date": FEBRUARY} for answer in ANSWERS)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(validation, "note_applied", lambda *_: 1 / 0)
        validation.load_validated(spark, source_path, store)
    for _ in range(2):
        assert values(
            validation.load_validated(spark, source_path, store), "batch_date"
        ) == [JANUARY, FEBRUARY]
    assert read_clean_row_ids(spark, tmp_path) == [1, 2, 5, 6]
    assert rows(store.read(RECORD_ERRORS), "record_id", "processing_file_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
    ]
    statuses = rows(store.read(RUNS), "processing_file_id", "run_status")
    assert statuses == [(1, "succeeded"), (2, "transform_failed"), (3, "succeeded")]
    assert [store.read(table).count() for table in (MESSAGES, COLUMN_ERRORS)] == [3, 6]
