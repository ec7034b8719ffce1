"""Generate a deliberately corrupted copy of the sample tables. All injected values are synthetic.

Unique ids and required columns stay valid, but little else is preserved: rows are shuffled, batches don't follow
file order, a third of the rows share a hot key, and cells contain nulls, NaN and nearly parseable strings.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import ALL_TABLES
from tidystar.models.audit import COLUMN_ERRORS
from tidystar.models.spec import Table

EDGE_CASE_VALUES = {
    "string": [
        "",
        " ",
        "NA",
        " NA",
        "null",
        "Male ",
        "m",
        "ON",
        "usa ",
        "1",
        "1.0",
        "1.",
        "+7 ",
        "1\n",
        "1e999",
        "2147483648",
        " TRUE ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\r\nlines",
        "é" * 51,
        "🚧" * 10 + "  ",
        "x" * 300,
        "2023-02-29 00:00:00",
        "2023-03-12 02:30:00",
        "2022-06-01 24:00:00",
        "03/12/2023",
        "02/29/2023",
        "02:30",
        "24:00",
    ],
    "double": [
        float("nan"),
        float("inf"),
        0.0,
        -0.0,
        24.0,
        90.0,
        -180.0,
        1e-7,
        1e15,
        -1.0,
    ],
    "bigint": [0, -1, 1, 10, 99, 100, 2**40],
    "int": [1, 7],
    "timestamp_ntz": [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 1, 1),
        datetime(2022, 11, 6, 1, 30, 0, 123456),
    ],
    "date": [],
}

HOT_KEYS = {
    "social_survey": ["user_id", "gender"],
    "meter_inventory": ["objectid", "street_id"],
    "crime_incidents": ["incident_num", "address"],
    "traffic_crashes": ["case_id", "vz_pcf_group"],
    "inbox_files": ["file_path"],
    "audit_files": ["file_name"],
    "audit_runs": ["file_id"],
    "audit_record_errors": ["processing_file_id"],
    "audit_column_errors": ["record_id"],
}

EDGE_CASE_JSON = [
    "[]",
    "null",
    '{"age": 7}',
    '{"age": ["7"]}',
    '{"age": "7"} trailing',
    '{"Age": "7"}',
    "{'age': '7'}",
    '{"age": "7"',
    '{"x": {"age": "7"}}',
    json.dumps({"age": 'é "7"\n', "gender": "", "street_num": " "}),
]


def _corrupt_csv(text: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(['"', "\r", "\n  \n", ",", "\r\n", " "])
            + text[pos + rng.randrange(2) :]
        )
    return text


def _corrupt_records(table: Table, records: list[dict], rng: random.Random) -> None:
    is_feed = "row_id" in table.columns
    fields = [
        field
        for field in table.fields[table is not COLUMN_ERRORS :]
        if field.name in records[0]
    ]
    for record in records:
        for field in fields:
            is_nullable = not field.required or is_feed and field.name != "batch_date"
            if field.name == "csv_text":
                record["csv_text"] = record["csv_text"] and _corrupt_csv(
                    record["csv_text"], rng
                )
            if field.name == "record_text" and rng.random() < 0.3:
                record["record_text"] = rng.choice(EDGE_CASE_JSON)
            if rng.random() < 0.08:
                sampled_value = rng.choice(records)[field.name]
                edge_value = rng.choice(EDGE_CASE_VALUES[field.type] or [sampled_value])
                record[field.name] = rng.choice(
                    [sampled_value, edge_value, None if is_nullable else edge_value]
                )
    for column in HOT_KEYS.get(table.name, []):
        hot_key = next(
            record[column] for record in records if record[column] is not None
        )
        for record in rng.sample(records, len(records) // 3):
            record[column] = hot_key
            if table.name == "audit_runs":
                record["process_start_time"] = datetime(2023, 3, 11) + timedelta(
                    minutes=10 * rng.randrange(400)
                )
                record["process_end_time"] = record["process_start_time"] + timedelta(
                    minutes=10 * rng.randrange(5)
                )
            if column == "case_id" and rng.random() < 0.05:
                record["data_updated_at"] = datetime(2030, 1, 1)


def write_corrupted_copy(source_dir: Path, target_dir: Path, seed: int = 0) -> None:
    """Write a corrupted copy of every table in ``source_dir`` to ``target_dir``."""
    rng = random.Random(seed)
    for table in ALL_TABLES:
        source_table = pq.read_table(source_dir / f"{table.name}.parquet")
        records = source_table.to_pylist()
        _corrupt_records(table, records, rng)
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, source_table.schema),
            target_dir / f"{table.name}.parquet",
        )
