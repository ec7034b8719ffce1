import pytest

from tests.support import FEBRUARY, create_df, rows, values
from tidystar.catalog import QUERIES
from tidystar.jobs.quality import readiness
from tidystar.models.crime import CRIME_INCIDENTS
from tidystar.models.parking import METER_INVENTORY, STREETS
from tidystar.models.spec import Field, ForeignKey, Model, Table, id_field
from tidystar.operators.constraints import (
    ConstraintViolationError,
    build_constraint_report,
    verify_keys,
)
from tidystar.operators.deletes import delete_rows

TOWN = Table(
    "town",
    (id_field("town_id"), Field("name", width=4)),
    ("town_id",),
    unique=("name",),
)
ROAD = Table(
    "road",
    (id_field("road_id"), Field("town_id", "bigint"), Field("lanes", "int")),
    ("road_id",),
    foreign_keys=(ForeignKey("town_id", "town", cascade=True),),
)
SIGN = Table(
    "sign",
    (id_field("sign_id"), Field("road_id", "bigint")),
    ("sign_id",),
    foreign_keys=(ForeignKey("road_id", "road"),),
)
MODEL = Model("map", (TOWN, ROAD, SIGN))


def create_df_from_tuples(spark, table, *records):
    return create_df(
        spark, table, *(dict(zip(table.columns, record)) for record in records)
    )


@pytest.fixture
def sound_store(spark, store):
    with store.transaction() as tx:
        tx.append(TOWN, create_df_from_tuples(spark, TOWN, (1, "Ash"), (2, None)))
        tx.append(
            ROAD,
            create_df_from_tuples(spark, ROAD, (10, 1), (11, 1), (12, 2), (13, None)),
        )
        tx.append(SIGN, create_df_from_tuples(spark, SIGN, (100, 12)))
        verify_keys(tx, MODEL)
    return store


def test_report_counts_violations_per_rule(spark):
    towns = create_df_from_tuples(
        spark,
        TOWN,
        (1, "Ash"),
        (1, "ASH      "),
        (2, "Birch"),
        (3, None),
        (None, "Elm"),
    )
    raw_road_table = Table.of(
        "road", [("road_id", "bigint"), ("town_id", "bigint"), ("lanes", "string")]
    )
    roads = create_df_from_tuples(
        spark,
        raw_road_table,
        (10, 1, "2.0"),
        (11, 9, "two"),
        (12, 9, None),
        (13, None, "1"),
    )
    report = build_constraint_report(
        MODEL, {TOWN: towns, ROAD: roads, SIGN: create_df_from_tuples(spark, SIGN)}
    ).drop("model")
    assert rows(report.filter("violations > 0")) == [
        ("road", "lanes", "type", 4, 1),
        ("road", "town_id", "foreign key", 4, 2),
        ("town", "name", "length", 5, 1),
        ("town", "name", "unique", 5, 2),
        ("town", "town_id", "primary key", 5, 3),
        ("town", "town_id", "required", 5, 1),
    ]
    assert ("sign", "road_id", "foreign key", 0, 0) in rows(report)


@pytest.mark.parametrize(
    "table, record, finding",
    [
        (TOWN, (3, None), r"town\(name\): unique in 2 rows"),
        (TOWN, (None, "Oak"), r"town\(town_id\)"),
        (ROAD, (10, 1), r"road\(road_id\): primary key"),
        (SIGN, (101, 99), r"sign\(road_id\): foreign key in 1 rows"),
    ],
)
def test_key_violation_aborts_transaction(spark, sound_store, table, record, finding):
    rows_before = rows(sound_store.read(table))
    with pytest.raises(
        ConstraintViolationError, match=finding
    ), sound_store.transaction() as tx:
        tx.append(table, create_df_from_tuples(spark, table, record))
        verify_keys(tx, MODEL)
    assert rows(sound_store.read(table)) == rows_before


def test_delete_cascades_to_child_rows(spark, sound_store):
    with sound_store.transaction() as tx:
        delete_rows(tx, MODEL, TOWN, spark.range(1, 2).toDF("town_id"))
    assert values(sound_store.read(TOWN), "town_id") == [2]
    assert values(sound_store.read(ROAD), "road_id") == [12, 13]


def test_non_cascading_grandchild_reference_aborts_entire_delete(spark, sound_store):
    with pytest.raises(
        ConstraintViolationError, match="still used by sign"
    ), sound_store.transaction() as tx:
        delete_rows(tx, MODEL, TOWN, spark.range(1, 3).toDF("town_id"))
    assert sound_store.read(TOWN).count() == 2 and sound_store.read(ROAD).count() == 4


def test_all_models_report_matches_individual_checks(spark, either_dir):
    report = rows(QUERIES["all_models_constraint_report"](spark, either_dir))
    assert len({row[:2] for row in report}) == 21
    assert len({row[:4] for row in report}) == len(report)
    assert sum(rule == "foreign key" for _, _, _, rule, _, _ in report) == 17
    assert all(
        0 <= violations <= rows_checked for *_, rows_checked, violations in report
    )

    orphans = QUERIES["check_foreign_keys"](spark, either_dir).filter(
        "child_table LIKE 'audit%'"
    )
    expected = rows(orphans.groupBy("child_table", "child_column").sum("child_rows"))
    actual = [
        (table, column, n)
        for _, table, column, rule, _, n in report
        if rule == "foreign key" and n
    ]
    assert [entry for entry in actual if entry[0].startswith("audit")] == expected

    violated_rules = {
        (table, column, rule)
        for _, table, column, rule, _, violations in report
        if violations
    }
    assert {
        ("parking_meter", "street_num", "type"),
        ("collision", "collision_datetime", "type"),
    } <= violated_rules


def test_reports_count_duplicate_keys_and_int32_overflows(spark):
    meters = [
        {"objectid": 1},
        {"objectid": 1},
        {"objectid": 1, "batch_date": FEBRUARY},
        {"objectid": 2**40},
    ]
    report = readiness.build_parking_report(
        create_df(spark, METER_INVENTORY, *meters), create_df(spark, STREETS)
    )
    assert rows(report.filter("column_name = 'objectid'"), "rule", "violations") == [
        ("primary key", 2),
        ("required", 0),
        ("type", 1),
    ]
    report = readiness.build_crime_report(
        create_df(
            spark, CRIME_INCIDENTS, *({"incident_num": n} for n in ("a", "A ", "b"))
        )
    )
    assert rows(report.filter("rule = 'unique'"), "rows_checked", "violations") == [
        (3, 2)
    ]
