"""Tests that license detection ignores formatting but requires exact wording. Copyright holders are fictitious."""

import re
import textwrap
from pathlib import Path

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows
from tidystar.llm import queries
from tidystar.llm.license_texts import FULL_TEXT_DIGESTS, MIT, TEXTS
from tidystar.llm.licenses import build_license_catalog, scan_licenses

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def run_license_scan(spark, texts, catalog=None) -> list[tuple]:
    return [row[2:] for row in rows(scan_licenses(documents(spark, texts), catalog))]


def test_detects_licenses_across_formatting_and_spelling_variants(spark):
    transforms = [
        str.upper,
        lambda text: f"Copyright (c) 2019-2024 Jo Doe\r\nAll rights reserved.\r\n\r\n{text}",
        lambda text: textwrap.indent(f"© Example Org\n{text}", " * "),
        lambda text: re.sub(r"(?m)^\d\.", "-", text),
        lambda text: re.sub(r" (?=[a-z]{4})", "\n", text),
        lambda text: text.replace("icense", "icence")
        .replace("http:", "https:")
        .replace("HOLDER", "OWNER"),
        lambda text: text.replace('"', "“").replace(" and ", " & "),
    ]
    actual = run_license_scan(
        spark, [transform(text) for text in TEXTS.values() for transform in transforms]
    )
    assert actual == [
        (license_id, [license_id]) for license_id in TEXTS for _ in transforms
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="the system keeps no copies of the long licences",
)
def test_detects_long_licenses_with_and_without_appendix(spark):
    file_names = {"Artistic-1.0-Perl": "Artistic"}
    file_names |= {
        license_id: license_id.removesuffix(".0")
        for license_id in FULL_TEXT_DIGESTS.values()
        if "GPL" in license_id
    }
    cases = {}
    for license_id in FULL_TEXT_DIGESTS.values():
        text = (SYSTEM_LICENSES / file_names.get(license_id, license_id)).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases |= dict.fromkeys(
            [text, terms, textwrap.indent(text.upper(), "# ")], license_id
        )
        cases[text.replace(" not ", " ", 1)] = None
    assert [
        full_match for full_match, _ in run_license_scan(spark, list(cases))
    ] == list(cases.values())


def test_changed_wording_or_added_clause_does_not_match(spark):
    texts = [
        MIT.replace("free of charge", "for a fee"),
        f"{MIT}\nNot for resale.",
        "Not released under the MIT License.",
    ]
    assert run_license_scan(spark, texts) == [(None, [])] * 3


def test_detects_line_and_paragraph_notices_in_long_text(spark):
    text = f"# SPDX-License-Identifier: ISC\n{generate_text(1, 200_000)}\n\n{TEXTS['MPL-2.0']}\n\nLicenced under CC-BY-SA 4.0"
    assert run_license_scan(spark, [text]) == [
        (None, ["CC-BY-SA-4.0", "ISC", "MPL-2.0"])
    ]


def test_supports_custom_catalog(spark):
    entries = [
        ("B", "Use it well."),
        ("A", "USE IT, WELL"),
        ("Empty", "..."),
        ("Null", None),
        (None, "no name"),
    ]
    catalog = build_license_catalog(
        spark.createDataFrame(entries, "license string, text string")
    )
    assert run_license_scan(spark, ["use it\nwell", "", "no name"], catalog) == [
        ("A", ["A"]),
        (None, []),
        (None, []),
    ]


def test_handles_edge_case_rows(spark):
    assert run_license_scan(spark, EDGE_CASE_TEXTS) == [(None, [])] * len(
        EDGE_CASE_TEXTS
    )
    assert run_license_scan(spark, []) == []
    docs = with_conflicting_columns(
        documents(spark, [MIT, MIT, MIT, TEXTS["ISC"]], [None, 1, 1, 1]), "license"
    )
    assert rows(scan_licenses(docs).drop("digest")) == [
        (None, "MIT", ["MIT"]),
        (1, "ISC", ["ISC", "MIT"]),
    ]


def test_query_detects_notices_in_sample_data_without_python_udfs(spark, sample_dir):
    notices = {
        "licensed under the apache license version 2 0": "Apache-2.0",
        "licensed under cc by nc 4 0": "CC-BY-NC-4.0",
        "this work is licensed under the gnu general public license version 3": "GPL-3.0",
        "all rights reserved": "LicenseRef-All-Rights-Reserved",
        "released under the mit license": "MIT",
    }

    def get_expected_licenses(text: str) -> list[str]:
        lines = {
            " ".join(re.findall(r"\w+", line)) for line in text.lower().split("\n")
        }
        return [license_id for notice, license_id in notices.items() if notice in lines]

    result_df = queries.document_licenses(spark, sample_dir)
    assert "BroadcastHashJoin" in get_physical_plan(result_df) and not re.search(
        "Python|Arrow|Pandas|RDD", get_physical_plan(result_df)
    )
    assert rows(result_df, "doc_id", "licenses") == sorted(
        (doc_id, get_expected_licenses(text))
        for doc_id, text in load_sample_texts(sample_dir).items()
    )
