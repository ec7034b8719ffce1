"""Tests for the inbox jobs. The CSV inputs are synthetic, and most are intentionally malformed."""

import json
from datetime import datetime

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import create_df, parse_csv_reference, rows, values
from tidystar.jobs.inbox import parsing, runs, schemas
from tidystar.jobs.parking.cleaning import SOURCE_LAYOUT
from tidystar.models.audit import AUDIT_MODEL, CATEGORIES, FILES, RUNS
from tidystar.models.inbox import INBOX_FILES
from tidystar.operators.constraints import verify_keys


def create_inbox_df(spark, *files: tuple[str, str | None]):
    metadata = {"file_path": "/landing/raw/f.csv", "arrived_at": datetime(2025, 1, 1)}
    deliveries = (
        {
            "delivery_id": delivery_id,
            "category_name": category,
            "csv_text": text,
            **metadata,
        }
        for delivery_id, (category, text) in enumerate(files, 1)
    )
    return create_df(spark, INBOX_FILES, *deliveries)


def create_categories_df(spark, **schema_texts):
    entries = enumerate(schema_texts.items(), 1)
    return create_df(
        spark,
        CATEGORIES,
        *(dict(zip(CATEGORIES.columns, (n, *entry))) for n, entry in entries),
    )


CSV_FRAGMENTS = st.sampled_from(
    [
        "a",
        "NA",
        "é",
        " ",
        ",",
        ",",
        '"',
        '""',
        '"x"',
        "\n",
        "\n",
        "\r",
        "\r\n",
        "\ufeff",
    ]
)


@given(
    texts=st.lists(
        st.lists(CSV_FRAGMENTS, max_size=14).map("".join), min_size=150, max_size=150
    )
)
@example(
    texts=[
        "",
        "\ufeff",
        '\ufeff"a,b"\n1',
        'a\n"' + 'x""\n' * 50_000 + '"',
        "a" + ',""' * 20_000 + "\n1",
    ]
)
@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=["large_base_example"],
)
def test_parsing_matches_reference_parser(spark, texts):
    cells, malformed = [], []
    for delivery_id, text in enumerate(texts, 1):
        records = parse_csv_reference(text)
        sizes = [record and len(record) for record in records]
        malformed += [
            (delivery_id, n, size, sizes[0])
            for n, size in enumerate(sizes)
            if size is None or size != sizes[0]
        ]
        if records and None not in sizes and max(sizes) == sizes[0]:
            for record_no, record in enumerate(records[1:], 1):
                padded = enumerate(zip(records[0], record + [""] * sizes[0]), 1)
                cells += [
                    (delivery_id, record_no, n, name, None if v in ("", "NA") else v)
                    for n, (name, v) in padded
                ]
    inbox_df = create_inbox_df(spark, *(("Any", text) for text in texts))
    assert rows(parsing.scan_cells(inbox_df)) == cells
    assert (
        rows(
            parsing.malformed_records(inbox_df).drop(
                "problem", "file_path", "record_text"
            )
        )
        == malformed
    )


def test_record_numbers_are_contiguous_across_chunks(spark):
    count = 2 * parsing.RECORDS_PER_CHUNK + 1
    cells_df = parsing.scan_cells(
        create_inbox_df(
            spark, ("Any", "n\n" + "\n".join(str(n) for n in range(1, count + 1)))
        )
    )
    assert rows(cells_df, "record_no", "cell_value") == [
        (n, str(n)) for n in range(1, count + 1)
    ]


def test_type_inference_uses_all_values(spark):
    text = "gaps,whole,huge,flag,padded,mixed\n, 1 ,1,TRUE,true,1\nNA,,9223372036854775808,false, true,true\n"
    inferred_df = parsing.infer_types(
        create_inbox_df(spark, ("Any", text), ("Any", "lonely\n"))
    )
    assert dict(rows(inferred_df, "column_name", "inferred_type")) == {
        "gaps": "double",
        "whole": "long",
        "huge": "double",
        "flag": "boolean",
        "padded": "string",
        "mixed": "string",
        "lonely": "string",
    }


def test_rerun_replaces_quarantined_records(spark, store):
    for _ in range(2):
        parsing.quarantine_malformed_records(
            store, create_inbox_df(spark, ("Any", 'a,b\n1\r\n2,"x\ny'))
        )
    actual = rows(
        store.read(parsing.MALFORMED_RECORDS), "problem", "file_path", "record_text"
    )
    assert actual == [
        ("open_quote", "/landing/raw/f.csv", '2,"x\ny'),
        ("too_few_fields", "/landing/raw/f.csv", "1"),
    ]


def test_stored_schemas_must_be_json_objects_with_supported_types(spark):
    texts = {
        "good": '{"a": "long"}',
        "type": '{"a": "date"}',
        "null": '{"a": null}',
        "cut": '{"a": "long"',
    }
    assert rows(
        schemas.parse_stored_schemas(
            create_categories_df(spark, **texts, list="[]", none=None)
        )
    ) == [(1, {"a": "long"})]


def test_inferred_schema_is_stored_in_column_order_and_others_are_unchanged(
    spark, store
):
    with store.transaction() as tx:
        tx.append(
            CATEGORIES,
            create_categories_df(spark, Open=None, Set="not even JSON", Unused=None),
        )
    inbox_df = create_inbox_df(
        spark,
        ("open ", "z,a,z\n1,true,word\n"),
        ("OPEN", "z,a,m\n1.5,,\n"),
        ("Set", "a\n1\n"),
    )
    schemas.register_schemas(store, inbox_df)
    inferred, existing, unused = (text for _, _, text in rows(store.read(CATEGORIES)))
    assert list(json.loads(inferred).items()) == [
        ("z", "double"),
        ("a", "boolean"),
        ("m", "string"),
    ]
    assert (existing, unused) == ("not even JSON", None)
    assert rows(schemas.register_schemas(store, inbox_df)) == []


def test_typed_tables_resolve_columns_by_name_and_set_invalid_values_to_null(
    spark, store
):
    schema = json.dumps({"n (no.)": "long", "x": "double", "X": "boolean"})
    inbox_df = create_inbox_df(
        spark,
        ("Feed", "x,extra,n (no.)\n1.5,e,7.00\nfar,e,NA\n"),
        ("Feed", "X\nTRUE\n1\n"),
    )
    cast_failures_df = schemas.read_by_schema(
        store, inbox_df, create_categories_df(spark, Feed=schema)
    )
    assert rows(cast_failures_df) == [
        (1, 2, "x", "double", "far"),
        (2, 2, "X", "boolean", "1"),
    ]
    assert rows(store.read(schemas.typed_table_name(1))) == [
        (1, 1, 7, 1.5, None),
        (1, 2, None, None, None),
        (2, 1, None, None, True),
        (2, 2, None, None, None),
    ]


def test_each_file_is_cleaned_by_category_and_audited_once(spark, store):
    meters_csv = (
        ",".join(["ON_OFFSTREET_TYPE", "ACTIVE_METER_FLAG", *SOURCE_LAYOUT.drops])
        + "\nOFF,U,x\n"
    )
    files = [
        ("SanFrancisco", meters_csv),
        ("socialmedia ", "Age,Gender,Age,GenderCode\n 41.5 ,Male,old,stale\n"),
        ("SocialMedia", "Age,Gender\n20,Male\nold,Male\n"),
        ("Notes", None),
        ("Notes", 'a,b\n"1,2"\n'),
    ]
    runs.run_inbox(store, create_inbox_df(spark, *files[:3]))
    outcomes_df = runs.run_inbox(store, create_inbox_df(spark, *files))
    assert rows(
        outcomes_df, "delivery_id", "run_status", "initial_count", "processed_count"
    ) == [
        (1, "succeeded", 1, 1),
        (2, "succeeded", 1, 1),
        (3, "transform_failed", 2, 0),
        (4, "read_failed", 0, 0),
        (5, "succeeded", 1, 1),
    ]
    labels = {
        "ON_OFFSTREET_TYPE_DESC": "OFF_STREET",
        "ACTIVE_METER_FLAG_DESC": "Unmetered",
    }
    assert rows(store.read(runs.CLEAN_RECORDS)) == [
        (1, 1, {"ON_OFFSTREET_TYPE": "OFF", "ACTIVE_METER_FLAG": "U", **labels}),
        (
            2,
            1,
            {
                "Age": " 41.5 ",
                "Gender": "Male",
                "Age Group": "40-44",
                "GenderCode": "M",
            },
        ),
        (5, 1, {"a": "1,2", "b": None}),
    ]
    assert values(store.read(FILES), "file_category_id") == [1, 2, 2, 3, 3]
    assert values(store.read(RUNS), "processing_file_id") == [1, 2, 3, 4, 5]
    verify_keys(store.snapshot(), AUDIT_MODEL)
