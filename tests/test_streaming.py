"""Tests for micro-batch processing and stream recovery after a restart. The small CSV files are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_result,
    create_duckdb_connection,
    create_df,
    write_stream_file,
    rows,
    values,
)
from tidystar.catalog import QUERIES
from tidystar.jobs.parking.cleaning import SOURCE_LAYOUT
from tidystar.jobs.social.sql import SOCIAL_CLEAN, SOCIAL_NORMALIZE
from tidystar.jobs.social.stored_star import GENDERS
from tidystar.jobs.social.validation import QUARANTINE
from tidystar.models.audit import AUDIT_MODEL, FILES, RUNS
from tidystar.models.parking import METER_INVENTORY
from tidystar.models.social import SOCIAL_SURVEY
from tidystar.operators.constraints import verify_keys
from tidystar.sources.tables import load
from tidystar.streaming import answers, deliveries, reports, run_log, sql
from tidystar.streaming.runner import TriggerConfig

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture(scope="module")
def db(sample_dir):
    return create_duckdb_connection(sample_dir)


def delete_last_checkpoint_commit(root_dir: Path) -> None:
    """Simulate a crash after a micro-batch is written but before Spark commits it to the checkpoint."""
    last_commit = max(root_dir.rglob("commits/[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_with_crash(sample_dir, tmp_path):
    """Split each sample table into three shuffled files. The stream reads two, crashes, resumes and reads the third."""

    def run(start_stream, *table_names: str) -> None:
        for parts in ([0, 1], [2]):
            for name in table_names:
                table = pq.read_table(f"{sample_dir}/{name}.parquet")
                shuffled_indices = random.Random(name).sample(
                    range(len(table)), len(table)
                )
                (tmp_path / name).mkdir(exist_ok=True)
                for part in parts:
                    pq.write_table(
                        table.take(shuffled_indices[part::3]),
                        tmp_path / name / f"{part}.parquet",
                    )
            start_stream(
                *(str(tmp_path / name) for name in table_names)
            ).awaitTermination()
            delete_last_checkpoint_commit(tmp_path)

    return run


def test_inbox_totals_and_audit_rows(run_with_crash, store, db):
    run_with_crash(
        lambda source: deliveries.watch_inbox(source, store, ONE_FILE_PER_BATCH),
        "inbox_files",
    )
    assert_same_result(
        store.read(deliveries.DAILY_DELIVERIES), db.sql(sql.STREAM_INBOX_AUDIT)
    )
    assert_same_result(
        store.read(RUNS).select("delivery_id"),
        db.sql("SELECT delivery_id FROM inbox_files"),
    )
    assert store.read("clean_records").count() == sum(
        values(store.read(RUNS), "count_of_processed_records")
    )
    verify_keys(store.snapshot(), AUDIT_MODEL)


def test_answers_are_routed_to_clean_or_quarantine_exactly_once(
    run_with_crash, store, db
):
    run_with_crash(
        lambda source: answers.validate_answers(source, store, ONE_FILE_PER_BATCH),
        "social_survey",
    )
    assert_same_result(
        answers.compute_rule_error_rates(store.snapshot()),
        db.sql(sql.STREAM_SURVEY_QUARANTINE),
    )
    routed_df = (
        store.read(answers.CLEAN_ANSWERS)
        .select("row_id")
        .union(store.read(QUARANTINE).select("row_id"))
    )
    assert_same_result(routed_df, db.sql("SELECT row_id FROM social_survey"))


def test_deduplication_state_survives_restart(spark, run_with_crash, tmp_path, db):
    target = str(tmp_path / "distinct")
    checkpoint = str(tmp_path / "checkpoint")
    run_with_crash(
        lambda source: reports.deduplicate_police_records(
            spark, source, target, checkpoint, ONE_FILE_PER_BATCH
        ),
        "crime_incidents",
    )
    assert_same_result(spark.read.parquet(target), db.sql(sql.STREAM_CRIME_DEDUP))


def test_revisions_retract_previous_values_from_daily_totals(run_with_crash, store, db):
    run_with_crash(
        lambda source: reports.total_casualties(source, store, ONE_FILE_PER_BATCH),
        "traffic_crashes",
    )
    assert_same_result(
        store.read(reports.DAILY_CASUALTIES), db.sql(sql.STREAM_CRASH_DAILY_TOTALS)
    )


def test_errors_join_to_runs_regardless_of_arrival_order(run_with_crash, store, db):
    run_with_crash(
        lambda runs_dir, errors_dir: run_log.track_error_rates(
            runs_dir, errors_dir, store, ONE_FILE_PER_BATCH
        ),
        "audit_runs",
        "audit_record_errors",
    )
    assert_same_result(
        run_log.compute_hourly_error_rates(store.snapshot()),
        db.sql(sql.STREAM_RUN_ERROR_RATES),
    )


def test_retry_sessions_are_independent_of_arrival_order(
    spark, sample_dir, run_with_crash, store, db
):
    files_df = load(spark, sample_dir, FILES)
    run_with_crash(
        lambda source: run_log.track_retries(
            source, files_df, store, ONE_FILE_PER_BATCH
        ),
        "audit_runs",
    )
    assert_same_result(
        store.read(run_log.RETRY_EPISODES).drop("last_run_id"),
        db.sql(sql.STREAM_RETRY_SESSIONS),
    )


def test_late_run_merges_two_sessions_at_exact_gap_boundary(spark, store, tmp_path):
    def ingest_runs_and_get_attempts(*minute_offsets: float) -> list[int]:
        start_times = [
            datetime(2024, 1, 1) + timedelta(minutes=offset)
            for offset in minute_offsets
        ]
        run = {"processing_file_id": 1, "file_id": 1, "count_of_processed_records": 0}
        write_stream_file(
            tmp_path / "runs",
            RUNS,
            *(run | {"process_start_time": start} for start in start_times),
        )
        files_df = create_df(spark, FILES, {"file_id": 1, "file_name": "/raw/a.csv"})
        run_log.track_retries(
            str(tmp_path / "runs"), files_df, store
        ).awaitTermination()
        return values(store.read(run_log.RETRY_EPISODES), "attempts")

    assert ingest_runs_and_get_attempts(0, 60, 90.001) == [1, 1, 1]
    assert ingest_runs_and_get_attempts(30) == [1, 3]


def test_surrogate_keys_are_stable_across_restart(store, tmp_path):
    for genders in (["Female", "NA", "Female"], ["Male", None, "Female"]):
        write_stream_file(
            tmp_path / "answers",
            SOCIAL_SURVEY,
            *({"gender": gender} for gender in genders),
        )
        answers.normalize_answers(str(tmp_path / "answers"), store).awaitTermination()
        delete_last_checkpoint_commit(tmp_path)
    assert rows(store.read(GENDERS)) == [(1, "Female"), (2, None), (3, "Male")]
    assert values(
        answers.read_facts_with_dimensions(store.snapshot()), "gender_id"
    ) == [1, 1, 1, 2, 2, 3]


def test_streamed_star_schema_has_all_answers_and_consecutive_ids(
    spark, sample_dir, db
):
    fact_df = QUERIES["stream_social_normalize"](spark, sample_dir)
    expected_sql = f"""SELECT row_id, gender, age_group, country_id, platform_id
        FROM ({SOCIAL_NORMALIZE}) JOIN (SELECT row_id, gender FROM ({SOCIAL_CLEAN})) USING (row_id)"""
    assert_same_result(fact_df.drop("gender_id", "age_group_id"), db.sql(expected_sql))
    for dimension in ("gender", "age_group"):
        ids = values(
            fact_df.select(f"{dimension}_id", dimension).distinct(), f"{dimension}_id"
        )
        assert ids == list(range(1, fact_df.select(dimension).distinct().count() + 1))


def test_meter_files_are_audited_once_and_invalid_files_do_not_stop_stream(
    spark, store, tmp_path
):
    header = ",".join(METER_INVENTORY.columns)
    source_header = ",".join([*reversed(SOURCE_LAYOUT.needs), "ROW_ID"])
    file_batches = [
        {
            "good one+.csv": f"\ufeff{header}\n1,2024-01-01,7,,,M\n  \n2,2024-01-01\n",
            "header.csv": header,
        },
        {"long.csv": f"{header}\n3{',' * 46}\n", "other.csv": "a,b\n4,2024-01-01\n"},
        {
            "words.csv": f"{header}\n5,2024-01-01,seven\n",
            "zlast.csv": f"{header}\n6,2024-01-01\n",
        },
        {"empty.csv": ""},
        {
            "cut.csv": f'{header}\n7{"," * 45}"open\n8\n',
            "sender[1].csv": f"{source_header}\r\nU{',' * 15},9\r\n",
        },
    ]
    (tmp_path / "raw").mkdir()
    for file_batch in file_batches:
        for name, text in file_batch.items():
            (tmp_path / "raw" / name).write_text(text, encoding="utf-8")
        deliveries.watch_meter_files(
            str(tmp_path / "raw"), str(tmp_path / "clean"), store
        ).awaitTermination()
        delete_last_checkpoint_commit(tmp_path)

    clean_df = deliveries.read_clean_meters(spark, str(tmp_path / "clean"))
    assert rows(clean_df, "row_id", "active_meter_flag_desc") == [
        (1, "Active"),
        (2, None),
        (6, None),
        (9, "Unmetered"),
    ]
    runs_df = store.read(RUNS).join(store.read(FILES), "file_id")
    audit_rows = rows(
        runs_df,
        "file_name",
        "run_status",
        "initial_count_of_records",
        "count_of_processed_records",
    )
    assert [(Path(name).name, *outcome) for name, *outcome in audit_rows] == [
        ("cut.csv", "read_failed", 0, 0),
        ("empty.csv", "read_failed", 0, 0),
        ("good one+.csv", "succeeded", 2, 2),
        ("header.csv", "succeeded", 0, 0),
        ("long.csv", "read_failed", 0, 0),
        ("other.csv", "transform_failed", 1, 0),
        ("sender[1].csv", "succeeded", 1, 1),
        ("words.csv", "transform_failed", 1, 0),
        ("zlast.csv", "succeeded", 1, 1),
    ]
