"""Tests for the CSV-to-CSV jobs. All input files, including the malformed ones, are synthetic."""

import csv
import itertools
import os
import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    parse_csv_reference,
    get_physical_plan,
    rows,
    settings,
    count_shuffled_rows,
    values,
)
from tidystar.jobs.audit import trail
from tidystar.jobs.cleaning import clean_file
from tidystar.jobs.parking import cleaning as parking
from tidystar.jobs.social import star
from tidystar.jobs.social.cleaning import clean_answer_file
from tidystar.models.audit import CATEGORIES, FILES, RUNS
from tidystar.operators.columns import MissingColumnsError
from tidystar.plans.concurrency import run_concurrently
from tidystar.sources.csv import POSITION, infer_csv_types, read_csv

ANSWERS = """\
User ID,Age,Gender,Country,Primary Platform,Work/Study Time (hrs.)
1,32,Other12,Germany,TikTok,""
2,62,Other,India,YouTube,2.87
3,4.9,Female,USA,Facebook,NA
4,-1,Other,Canada,Tiktok,007
5,,,India,YouTube,1
"""

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "1k",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def raw(tmp_path):
    def write(text: str, name: str = "input.csv") -> str:
        path = tmp_path / "raw" / name
        path.parent.mkdir(exist_ok=True, parents=True)
        path.write_bytes(text.encode())
        return str(path)

    return write


def written(output_dir: Path) -> list[list[str]]:
    """Read CSV part files without Spark and return the header followed by the sorted records."""
    parts = []
    for part in output_dir.glob("part-*"):
        with part.open(newline="", encoding="utf-8") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    return [parts[0][0], *sorted(record for part in parts for record in part[1:])]


def get_run_outcomes(store) -> list[tuple]:
    outcome_columns = (
        "run_status",
        "initial_count_of_records",
        "count_of_processed_records",
    )
    return [
        row[1:]
        for row in rows(store.read(RUNS), "processing_file_id", *outcome_columns)
    ]


def test_read_csv_follows_csv_rules_and_casts_by_column_name(spark, raw):
    path = raw(
        '\ufeffnote,n,note\r\n" a ""b"", c\\",5.0,x\r\n\r\n   \r\n"N/A",-3\r\n"two\nlines",NULL,z'
    )
    df = read_csv(spark, path, {"n": "bigint", "absent": "double"})
    assert df.dtypes == [("note", "string"), ("n", "bigint"), ("note_1", "string")]
    assert rows(df) == [
        (None, -3, None),
        (' a "b", c\\', 5, "x"),
        ("two\nlines", None, "z"),
    ]


def test_type_inference_ignores_missing_values_and_keeps_dates_as_strings(spark, raw):
    path = raw(
        "text,Time (hrs),flag,day,blank\n1,2,TRUE,2024-01-01,\nNA,2.5,false,2024-01-02,None\n"
    )
    df = read_csv(spark, path, infer_csv_types(spark, path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert rows(df) == [
        (None, 2.5, False, "2024-01-02", None),
        (1, 2.0, True, "2024-01-01", None),
    ]


@pytest.mark.parametrize(
    "note", ["plain", '"quoted, ""but"" on one line"', '"one\n""\n,two"",\n\n"']
)
def test_large_file_is_read_in_multiple_partitions(spark, raw, note):
    path = raw("n,note\n" + "".join(f"{n},{note}\n" for n in range(2000)))
    with settings(spark, SMALL_SPLITS):
        df = read_csv(spark, path, {"n": "int"})
        assert rows(df) == [(n, next(csv.reader([note]))[0]) for n in range(2000)]
        assert df.select(spark_partition_id()).distinct().count() > 1


def test_split_read_handles_unescaped_quotes_and_fields_longer_than_a_split(spark, raw):
    rng = random.Random(2)
    fields = [
        "plain",
        '5" pipe',
        '"a,b"',
        '"x\r\ny"',
        '"""\n\n  \n,"""',
        '"q"tail',
        "lone\rreturn",
        '"\n",',
    ]
    records = [
        f"{n},{rng.choice(fields)}" + rng.choice(["\n", "\r\n", "\n \n"])
        for n in range(1500)
    ]
    records[700] = '700,"' + "long\n" * 1000 + '"\n'
    text = "\ufeff\nn,a,b\r\n" + "".join(records)
    with settings(spark, SMALL_SPLITS):
        df = read_csv(spark, raw(text), add=[POSITION]).orderBy(POSITION)
        assert [[row.n, row.a] for row in df.collect()] == [
            record[:2] for record in parse_csv_reference(text)[1:]
        ]
        with pytest.raises(Exception, match="malformed"):
            read_csv(spark, raw(text + '1500,a,"never closed\n')).count()


def test_only_multiline_records_are_shuffled(spark, raw):
    notes = ["plain" if n % 100 else "two\nlines" for n in range(3000)]
    path = raw("n,note\n" + "".join(f'{n},"{note}"\n' for n, note in enumerate(notes)))
    with settings(spark, SMALL_SPLITS):
        df = read_csv(spark, path, {"n": "int"})
        assert 0 < count_shuffled_rows(df) <= 2 * notes.count("two\nlines")
    assert rows(df, "n", "note") == list(enumerate(notes))


def test_quote_state_persists_across_batches_and_resets_between_splits(spark, raw):
    notes = ["plain", "a\n\nb", '\n"\n'] * 40
    for part in range(4):
        records = "".join(
            '{},"{}"\n'.format(part, note.replace('"', '""')) for note in notes
        )
        input_dir = Path(raw(f"part,note\n{records}", f"parts/{part}.csv")).parent
    multi_split_conf = {
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with settings(spark, SMALL_SPLITS | multi_split_conf):
        assert rows(read_csv(spark, str(input_dir), {"part": "int"})) == sorted(
            itertools.product(range(4), notes)
        )


FILLER = "".join(f"{n},filler\n" for n in range(300))

parametrize_split_sizes = pytest.mark.parametrize(
    "splits", [{}, SMALL_SPLITS], ids=["whole", "split"]
)


@parametrize_split_sizes
@pytest.mark.parametrize(
    "start",
    [
        'a,b\r\n1,"x\r\ny"\r\n',
        "a,b\n1,x\r\n2,lone\rreturn\n",
        'a,b\r\n"q"tail,x\n',
        "a,b\na,b\n",
        '"a\nz",b\n',
    ],
    ids=[
        "quoted CRLF",
        "CR after LF",
        "LF after CRLF",
        "repeated header",
        "header with a break",
    ],
)
def test_parsed_records_are_independent_of_split_size(spark, raw, splits, start):
    with settings(spark, splits):
        actual = rows(read_csv(spark, raw(start + FILLER)))
    assert actual == sorted(map(tuple, parse_csv_reference(start + FILLER)[1:]))


@parametrize_split_sizes
def test_unclosed_quote_fails_read_instead_of_dropping_records(
    spark, raw, store, splits
):
    with settings(spark, splits), pytest.raises(Exception, match="malformed"):
        clean_file(spark, raw(f'a,b\n1,"open\n{FILLER}'), "Notes", store)
    assert get_run_outcomes(store) == [("read_failed", 0, 0)]


@parametrize_split_sizes
def test_files_with_mismatched_headers_are_rejected(spark, raw, splits):
    raw(f"a,b\n{FILLER}", "parts/one.csv")
    with settings(spark, splits), pytest.raises(
        Exception, match="header does not conform"
    ):
        read_csv(
            spark, str(Path(raw(f"b,a\n{FILLER}", "parts/two.csv")).parent)
        ).collect()


def test_large_file_of_single_line_records_is_read_without_shuffle(spark, raw):
    with settings(spark, SMALL_SPLITS):
        assert "Exchange" not in get_physical_plan(
            read_csv(spark, raw(f"\ufeff\r\na,b\r\n{FILLER}"))
        )


@pytest.mark.parametrize(
    "kind, text",
    [
        ("double", "12d"),
        ("double", "0x1p3"),
        ("date", "2024"),
        ("date", "2024-01-05 junk"),
    ],
)
def test_values_requiring_lenient_cast_are_rejected(spark, raw, kind, text):
    with pytest.raises(Exception, match=f"holds: {text}"):
        read_csv(spark, raw(f"a\n{text}\n"), {"a": kind}).collect()


def test_file_name_is_not_treated_as_glob(spark, raw, store):
    raw("a\nother\n", "m1.csv")
    assert rows(clean_file(spark, raw("a\nown\n", "m[1].csv"), "Notes", store)) == [
        ("own",)
    ]


def test_concurrent_jobs_record_separate_runs(spark, raw, store):
    run_concurrently(
        spark,
        *(
            partial(clean_file, spark, raw("a\n1\n", f"{n}.csv"), "Notes", store)
            for n in range(4)
        ),
    )
    assert rows(store.read(RUNS), "processing_file_id", "file_id") == [
        (n, n) for n in range(1, 5)
    ]
    assert store.read(CATEGORIES).count() == 1


def test_clean_file_can_infer_types_and_count_distinct_records(spark, raw, store):
    output = clean_file(
        spark,
        raw("a,b\n1.50,007\n1.5,7\n"),
        "Notes",
        store,
        infer_types=True,
        count_distinct=True,
    )
    assert rows(output) == [(1.5, 7)] * 2 and values(
        store.read(RUNS), "count_of_distinct_records"
    ) == [1]


def test_answer_cleaning_preserves_source_headers(spark, raw, store, tmp_path):
    clean_answer_file(spark, raw(ANSWERS), store)
    assert written(tmp_path / "clean" / "processed_input.csv") == [
        [*ANSWERS.splitlines()[0].split(","), "Age Group", "GenderCode"],
        ["1", "32", "Other12", "Germany", "TikTok", "", "30-34", ""],
        ["2", "62", "Other", "India", "YouTube", "2.87", "60-64", "O"],
        ["3", "4.9", "Female", "USA", "Facebook", "", "0-4", "F"],
        ["4", "-1", "Other", "Canada", "Tiktok", "007", "", "O"],
        ["5", "", "", "India", "YouTube", "1", "", ""],
    ]


def test_meter_cleaning_preserves_source_headers_without_shuffle(spark, raw, store):
    header = ",".join(
        [
            "OBJECTID",
            "ON_OFFSTREET_TYPE",
            "ACTIVE_METER_FLAG",
            *parking.SOURCE_LAYOUT.drops,
        ]
    )
    source = raw(f"{header}\n1,ON,P{',30/12/2024' * 14}\n2,on,X\n")
    cleaned_df = parking.clean_meter_file(spark, source, store)
    assert cleaned_df.columns[3:] == [
        "ON_OFFSTREET_TYPE_DESC",
        "ACTIVE_METER_FLAG_DESC",
    ]
    assert rows(cleaned_df) == [
        ("1", "ON", "P", "ON_STREET", "pay-by-license plate Pay-station"),
        ("2", "on", "X", None, None),
    ]
    assert values(store.read(CATEGORIES), "file_category_name") == ["SanFrancisco"]
    assert "Exchange" not in get_physical_plan(
        parking.clean_meters(read_csv(spark, source))
    )

    with pytest.raises(MissingColumnsError, match="data_as_of"):
        parking.clean_meter_file(spark, raw(header.upper() + "\n1\n"), store)
    assert get_run_outcomes(store)[-1] == ("transform_failed", 1, 0)


def test_run_records_file_path_timestamps_and_size(spark, raw, store):
    source = raw("a\né\n")
    os.utime(source, (86_400, 86_400))
    timestamps = (
        datetime(2025, 1, 1) + timedelta(seconds=n, microseconds=7)
        for n in itertools.count()
    )
    clean_file(spark, source, "Notes", store, clock=lambda: next(timestamps))
    run = store.read(RUNS).first()
    assert rows(store.read(FILES)) == [(1, 1, source)]
    assert (run.time_of_arrival, run.input_file_size) == (datetime(1970, 1, 2), "5")
    assert (run.process_start_time, run.process_end_time.second) == (
        datetime(2025, 1, 1, microsecond=7),
        1,
    )


def test_rerun_appends_audit_rows_and_overwrites_output(spark, raw, store):
    clean_file(spark, raw("a\n1\n2\n"), "It's New", store)
    output = clean_file(spark, raw('a\n3\n""\n'), "it's new  ", store)
    clean_file(spark, raw("a\n", "empty.csv"), " It's New", store)
    assert values(output, "a") == [None, "3"]
    assert rows(store.read(CATEGORIES)) == [
        (1, "It's New", None),
        (2, " It's New", None),
    ]
    assert rows(store.read(FILES), "file_id", "file_category_id") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert get_run_outcomes(store) == [
        ("succeeded", 2, 2),
        ("succeeded", 2, 2),
        ("succeeded", 0, 0),
    ]


@pytest.mark.parametrize("condition, kept", [("a > 1", 2), ("false", 0)])
def test_dataframe_transform_can_change_row_count(spark, raw, store, condition, kept):
    source = raw("a\n1\n2\n2\n3\n")
    clean_file(
        spark,
        source,
        "Numbers",
        store,
        {"a": "int"},
        lambda df: df.filter(condition).distinct().orderBy("a"),
    )
    assert get_run_outcomes(store) == [("succeeded", 4, kept)]


def test_clean_file_is_idempotent(spark, raw, store, tmp_path):
    first_df = clean_file(
        spark,
        raw('a,b\n" x\r\n""y"" ",0.1\n\\,1e-320\n'),
        "Notes",
        store,
        {"b": "double"},
    )
    second_df = clean_file(
        spark,
        str(tmp_path / "clean" / "processed_input.csv"),
        "Notes",
        store,
        first_df.schema,
    )
    assert rows(first_df) == rows(second_df) == [(' x\r\n"y" ', 0.1), ("\\", 1e-320)]


def test_output_directory_with_unrelated_files_is_not_overwritten(
    spark, raw, store, tmp_path
):
    clean_file(spark, raw("a\n1\n"), "Notes", store)
    unrelated_file = tmp_path / "clean" / "processed_input.csv" / "notes.txt"
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        clean_file(spark, raw("a\n2\n"), "Notes", store)
    assert unrelated_file.exists()


def test_missing_input_is_audited_and_raises(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        clean_file(spark, str(tmp_path / "raw" / "absent.csv"), "Notes", store)
    assert get_run_outcomes(store) == [("read_failed", 0, 0)]
    assert values(store.read(RUNS), "input_file_size") == ["0"]


@pytest.mark.parametrize(
    "text, error, outcome",
    [
        ("", "no header", ("read_failed", 0, 0)),
        ("Age,Gender\n1,Male,\n", "malformed", ("read_failed", 0, 0)),
        ('Age,Gender\n"1,Male\n', "malformed", ("read_failed", 0, 0)),
        ("Age,Gender\n1,Male\nold,Male\n", "holds: old", ("transform_failed", 2, 0)),
        ("Age,Sex\n1,Male\n", "missing columns: Gender", ("transform_failed", 1, 0)),
    ],
)
def test_failed_rerun_is_audited_and_preserves_previous_output(
    spark, raw, store, text, error, outcome
):
    previous_df = clean_answer_file(spark, raw(ANSWERS), store)
    with pytest.raises(Exception, match=error):
        clean_answer_file(spark, raw(text), store)
    assert get_run_outcomes(store) == [("succeeded", 5, 5), outcome]
    assert previous_df.count() == 5


def test_audit_failure_does_not_mask_original_error(spark, raw, store, monkeypatch):
    monkeypatch.setattr(trail, "record_run", lambda tx, run: 1 / 0)
    with pytest.raises(KeyError):
        clean_file(
            spark, raw("a\n1\n"), "Notes", store, transform=lambda df: {}["broken"]
        )


def test_star_schema_assigns_surrogate_keys_in_file_order(spark, raw, store, tmp_path):
    star.raw_to_star(spark, raw(ANSWERS), store)
    output_dir = tmp_path / "normalized"
    genders = [
        ["GenderID", "GenderDescription"],
        ["1", "Other12"],
        ["2", "Other"],
        ["3", "Female"],
        ["4", ""],
    ]
    assert written(output_dir / "gender_ref.csv") == genders
    assert written(output_dir / "age_group_ref.csv")[1:] == [
        ["1", "30-34"],
        ["2", "60-64"],
        ["3", "0-4"],
        ["4", ""],
    ]
    countries = written(output_dir / "country_ref.csv")
    platforms = written(output_dir / "platform_ref.csv")
    assert countries[::3] == [
        ["CountryID", "CountryName", "CountryCode"],
        ["3", "United Kingdom", "GB"],
    ]
    assert platforms[::5] == [
        ["PlatformID", "PlatformCode", "PlatformName"],
        ["5", "1005", "YouTube"],
    ]
    assert [
        record[:1] + record[-4:]
        for record in written(output_dir / "normalized_social_media_data.csv")
    ] == [
        ["User ID", "GenderID", "AgeGroupID", "CountryID", "PlatformID"],
        ["1", "1", "1", "", "4"],
        ["2", "2", "2", "5", "5"],
        ["3", "3", "3", "", "1"],
        ["4", "2", "4", "2", ""],
        ["5", "4", "4", "5", "5"],
    ]


def test_restart_reuses_clean_output_only_if_complete_and_up_to_date(
    spark, raw, store, tmp_path
):
    def run_and_count_cleaning_runs() -> int:
        star.raw_to_star(spark, source, store)
        return store.read(FILES).filter(col("file_name") == source).count()

    source = raw(ANSWERS)
    assert [run_and_count_cleaning_runs(), run_and_count_cleaning_runs()] == [1, 1]
    (tmp_path / "clean" / "processed_input.csv" / "_SUCCESS").unlink()
    assert run_and_count_cleaning_runs() == 2
    raw(ANSWERS + "6,20,Male,India,TikTok,1\n")
    assert run_and_count_cleaning_runs() == 3
    assert get_run_outcomes(store)[-2:] == [("succeeded", 6, 6)] * 2


def test_failed_dimension_write_leaves_no_stale_facts(
    spark, raw, store, tmp_path, monkeypatch
):
    def fail_on_country_write(df, path, **options):
        if "country_ref" in path:
            raise OSError("disk full")
        return original_write_csv(df, path, **options)

    star.raw_to_star(spark, raw(ANSWERS), store)
    original_write_csv = star.write_csv
    monkeypatch.setattr(star, "write_csv", fail_on_country_write)
    with pytest.raises(OSError):
        star.raw_to_star(spark, raw(ANSWERS.replace("Other12", "Female")), store)
    facts_dir = tmp_path / "normalized" / "normalized_social_media_data.csv"
    assert len(written(facts_dir)) == 1 and not (facts_dir / "_SUCCESS").exists()
    assert get_run_outcomes(store)[-1] == ("transform_failed", 5, 0)
