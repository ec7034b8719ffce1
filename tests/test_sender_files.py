"""Tests for ingesting source files from a directory into the error log and the models. All files are synthetic."""

import pytest

from tests.support import rows, values
from tidystar.jobs.inbox import inferred, loading, validation
from tidystar.jobs.inbox.runs import CLEAN_RECORDS
from tidystar.models.audit import (
    AUDIT_MODEL,
    COLUMN_ERRORS,
    MESSAGES,
    RECORD_ERRORS,
    RUNS,
)
from tidystar.operators.constraints import verify_keys
from tidystar.sources.deliveries import read_deliveries

ANSWERS = """\
User ID,Age,Gender,Daily Social Media Time (hrs),Sleep Quality (scale 1-10)
1,32,Other12,"",10
2,99,Female,2.5,1
3,-1,Male,1,NA
"""


@pytest.fixture
def deliver(store, tmp_path):
    def create_deliveries(category: str, **csv_texts: str):
        (tmp_path / "raw").mkdir(exist_ok=True)
        for name, text in csv_texts.items():
            (tmp_path / "raw" / f"{name}.csv").write_text(text)
        return read_deliveries(store, str(tmp_path / "raw"), category)

    return create_deliveries


@pytest.mark.parametrize(
    "quarantine, clean, held", [(False, [1, 2, 3], []), (True, [2], [1, 3])]
)
def test_invalid_records_are_logged_once_with_column_errors(
    store, deliver, quarantine, clean, held
):
    for files in ({"answers": ANSWERS}, {}):
        inbox_df = deliver("socialmedia ", **files)
        result = validation.run_validated(
            store,
            inbox_df,
            "SocialMedia",
            validation.ANSWER_RULES,
            quarantine=quarantine,
        )
    assert rows(result) == [
        (1, "succeeded", 2, 3, 1, "Daily Social Media Time (hrs)", 1, None),
        (1, "succeeded", 2, 3, 1, "Gender", 5, "Other12"),
        (1, "succeeded", 2, 3, 3, "Age", 4, "-1"),
    ]
    assert [
        store.read(table).count() for table in (RECORD_ERRORS, COLUMN_ERRORS, MESSAGES)
    ] == [2, 3, 3]
    assert values(store.read(CLEAN_RECORDS), "record_no") == clean
    assert values(store.read(validation.QUARANTINED_RECORDS), "record_no") == held
    assert rows(
        store.read(RUNS), "initial_count_of_records", "count_of_processed_records"
    ) == [(3, len(clean))]
    verify_keys(store.snapshot(), AUDIT_MODEL)


def test_transform_receives_inferred_types(store, deliver):
    inbox_df = deliver("Notes", numbers="n,x\n007,1.50\n7,1.5\n8,\n", torn='n\n"1')
    cells_df = inferred.run_with_inferred_types(
        store, inbox_df, lambda df: df.filter("long_value > 7")
    )
    assert [row[1:] for row in rows(cells_df)] == [
        (3, "n", "long", 8, None, None, None, 2)
    ]
    audit_cols = (
        "run_status",
        "initial_count_of_records",
        "count_of_processed_records",
        "count_of_distinct_records",
    )
    assert rows(store.read(RUNS), *audit_cols) == [
        ("read_failed", 0, 0, 0),
        ("succeeded", 3, 1, 2),
    ]


def test_load_deliveries_populates_models_and_logs_all_rejected_data(store, deliver):
    inbox_df = deliver(
        "Any",
        meters="LATITUDE,STREET_NAME,OBJECTID,COMMENTS\n1,Old,7.0,\nnorth,Elm,7,hello\n2,,8,\n",
        police="Time,IncidentNum,Date,Address\n10:30,a1 ,01/31/2024,First\n,A1,,Second\n",
        crashes="CASE_ID,primary_rd,data_updated_at\n5,New,2024-02-01 00:00:00\n5,Stale,2024-01-01 00:00:00\n",
        other="a\n1\n",
        torn="case_id\n1,2\n",
    )
    assert rows(
        loading.load_deliveries(store, inbox_df).drop("delivery_id", "longitude")
    ) == [
        ("crime", "A1", 1, None, "First"),
        ("parking", "7", 2, None, "Elm"),
        ("traffic", "5", 1, None, "New"),
    ]
    assert values(
        loading.get_model_store(store, "parking").read("parking_meter"),
        "meter_comments",
    ) == ["hello"]
    assert values(
        loading.get_model_store(store, "crime").read("incident"), "day_of_week"
    ) == ["Wednesday"]
    assert rows(store.read(loading.REJECTED_RECORDS), "model", "record_no") == [
        ("crime", 2),
        ("parking", 3),
    ]
    assert rows(
        store.read(loading.INVALID_VALUES), "record_no", "column_name", "bad_value"
    ) == [(2, "latitude", "north")]
    assert values(store.read(loading.UNLOADED_FILES), "reason") == [
        "skipped",
        "unreadable",
    ]
