from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tests.support import create_df, settings
from tidystar.functions import geo, times
from tidystar.functions.codes import bucket_label, decode
from tidystar.functions.convert import convert
from tidystar.functions.json_text import parse_json_object, json_string
from tidystar.functions.records import record_digest, record_hash
from tidystar.functions.text import sql_literal, normalize_name, missing_to_null
from tidystar.models.spec import Table

NAN = float("nan")


def evaluate(spark, column, inputs, **types):
    """Evaluate a column expression for each input, given as a scalar or a tuple matching the columns in `types`."""
    records = (
        dict(zip(types, item if isinstance(item, tuple) else (item,)))
        for item in inputs
    )
    return [
        row[0]
        for row in create_df(spark, Table.of("inputs", types.items()), *records)
        .select(column)
        .collect()
    ]


def assert_column_results(spark, column, cases: dict, **types):
    assert (
        dict(zip(cases, evaluate(spark, column, cases, **(types or {"x": "string"}))))
        == cases
    )


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${spark.app.name}", "two\nlines", "🚧"]
)
def test_sql_literal_round_trips(spark, text):
    assert spark.range(1).selectExpr(sql_literal(text)).first()[0] == text


def test_missing_value_markers_require_exact_match(spark):
    assert_column_results(
        spark,
        missing_to_null("x"),
        {
            "": None,
            "#N/A N/A": None,
            "None": None,
            " NA": " NA",
            "none": "none",
            " ": " ",
        },
    )


def test_normalize_name_only_lowercases_and_trims_trailing_spaces(spark):
    assert_column_results(
        spark, normalize_name("x"), {"EnQUÊTE  ": "enquête", " A": " a", "A\t": "a\t"}
    )


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            "int",
            {
                " +7 ": 7,
                "120.00": 120,
                "1.": None,
                "1.5": None,
                "14B": None,
                "2147483648": None,
                "1\n": None,
            },
        ),
        (
            "bigint",
            {
                "-9223372036854775808": -(2**63),
                "9223372036854775808": None,
                "": None,
                "٣": None,
            },
        ),
        (
            "double",
            {
                ".5": 0.5,
                "5.": 5.0,
                " 1E3": 1000.0,
                "1e999": None,
                "1,200": None,
                "12d": None,
                "inf": None,
            },
        ),
        (
            "boolean",
            {
                "1": True,
                " TRUE ": True,
                "0": False,
                "fAlse": False,
                "yes": None,
                "1.0": None,
            },
        ),
        (
            "timestamp_ntz",
            {
                "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
                "2023-02-29 08:15:00": None,
                "2024-05-06 24:00:00": None,
                "2024-5-6 01:00:00": None,
                "2024-05-06": None,
            },
        ),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conversions_are_strict_and_never_raise(spark, data_type, cases, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_column_results(spark, convert("x", data_type), cases | {None: None})


def test_decode_requires_exact_match(spark):
    assert_column_results(
        spark,
        decode("x", {"Male": "M"}),
        {"Male": "M", "male": None, "Male ": None, None: None},
    )


def test_buckets_include_lower_bound_and_exclude_upper_bound(spark):
    numbers = [-1.0, 0.0, 4.9, 5.0, 99.0, 100.0, None, NAN]
    labels = evaluate(spark, bucket_label(col("x"), 0, 100, 5), numbers, x="double")
    assert labels == [None, "0-4", "0-4", "5-9", "95-99", None, None, None]


def test_bucket_width_must_divide_range_evenly(spark):
    with pytest.raises(ValueError):
        bucket_label(col("x"), 0, 100, 7)


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    timestamp = times.combine_date_time("d", "t")
    parts = struct(
        timestamp, times.time_of_day(timestamp), times.weekday_name(timestamp)
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        [actual] = evaluate(
            spark, parts, [("03/12/2023", "02:30")], d="string", t="string"
        )
    assert tuple(actual) == (datetime(2023, 3, 12, 2, 30), "02:30:00", "Sunday")


def test_malformed_or_invalid_dates_and_times_return_null(spark):
    inputs = [
        ("7/4/23", "10:00"),
        ("02/30/2023", "10:00"),
        ("01/01/2023", "24:00"),
        ("01/01/2023", None),
    ]
    assert (
        evaluate(
            spark, times.combine_date_time("d", "t"), inputs, d="string", t="string"
        )
        == [None] * 4
    )


def test_point_wkt_uses_six_decimals_and_validates_coordinate_range(spark):
    cases = {
        (30.0123449, -149.5): "POINT (-149.500000 30.012345)",
        (0.0, -0.0000001): "POINT (0.000000 0.000000)",
        (90.0, 180.0): "POINT (180.000000 90.000000)",
        (91.0, 0.0): None,
        (None, 1.0): None,
    }
    assert_column_results(
        spark, geo.point_wkt("lat", "lon"), cases, lat="double", lon="double"
    )


def test_json_string_extracts_only_strings_from_complete_objects(spark):
    cases = {
        r' {"a.b": "café"} ': "café",
        '{"a.b": "-1", "x": "1", "x": "2"}': "-1",
        '{"a.b": "x", "y": nope}': None,
        '{"a.b": 7}': None,
        '{"a": {"b": "x"}}': None,
        '{"a.b": "x"': None,
        '{"a.b": "x"} more': None,
        '{"a.b": "x"}, {"a.b": "y"}': None,
        '["a.b"]': None,
    }
    assert_column_results(spark, json_string(parse_json_object("x")["a.b"]), cases)


def test_record_hashes_distinguish_null_position_and_ignore_sign_of_zero(spark):
    types = {"a": "string", "b": "string", "c": "double"}
    inputs = [
        ("x", None, 0.0),
        ("x", None, -0.0),
        (None, "x", 0.0),
        ("x", "", 0.0),
        ("", "x", 0.0),
    ]
    for hash_expr in (record_hash(list(types)), F.hex(record_digest(types))):
        hashes = evaluate(spark, hash_expr, inputs, **types)
        assert hashes[0] == hashes[1] and len(set(hashes)) == 4
