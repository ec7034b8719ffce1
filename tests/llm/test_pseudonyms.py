"""Tests that pseudonymization preserves formats and referential integrity. All PII, keys and secrets are synthetic."""

import re
from datetime import date, datetime
from ipaddress import ip_address

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows
from tidystar.llm import queries
from tidystar.llm.pseudonyms import (
    FormatPreservingCipher,
    iban_remainder,
    luhn_remainder,
    pseudonymize,
    replace_pii,
)

KEY = b"made up for the test"


def replaced(text: str, key: bytes = KEY) -> str:
    return replace_pii(FormatPreservingCipher(key), text)[0]


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_cipher_is_an_invertible_permutation(size):
    permuted = [
        FormatPreservingCipher(KEY).number(value, size, "test") for value in range(size)
    ]
    assert sorted(permuted) == [
        FormatPreservingCipher(KEY).number(value, size, "test", backwards=True)
        for value in permuted
    ]
    assert sorted(permuted) == list(range(size))


@pytest.mark.parametrize(
    "kind, value, is_valid",
    [
        (
            "card",
            "4111 1111 1111 1111",
            lambda pseudonym: luhn_remainder(pseudonym) == 0,
        ),
        ("card", "378282246310005", lambda pseudonym: luhn_remainder(pseudonym) == 0),
        ("card", "4111111111111114", lambda pseudonym: luhn_remainder(pseudonym) == 3),
        (
            "iban",
            "GB82 WEST 1234 5698 7654 32",
            lambda pseudonym: iban_remainder(pseudonym) == 1 and pseudonym[:2] == "GB",
        ),
        (
            "iban",
            "DE89370400440532013000",
            lambda pseudonym: iban_remainder(pseudonym) == 1,
        ),
        ("date", "2024-02-29", date.fromisoformat),
        (
            "date",
            "31.12.1999",
            lambda pseudonym: datetime.strptime(pseudonym, "%d.%m.%Y"),
        ),
        ("ip_address", "192.0.2.44", ip_address),
        (
            "ssn",
            "123-45-6789",
            lambda pseudonym: pseudonym[:3] not in ("000", "666")
            and pseudonym[0] != "9",
        ),
        ("phone", "+1 (202) 555-0143", lambda pseudonym: pseudonym.startswith("+1 (")),
        ("phone", "+44 20 7946 0958", lambda pseudonym: pseudonym.startswith("+4")),
        (
            "email",
            "Jo.Doe7@mail.example.com",
            lambda pseudonym: pseudonym.endswith(".com") and "example" not in pseudonym,
        ),
    ],
)
def test_pseudonym_is_a_different_valid_value_with_same_format(kind, value, is_valid):
    text, findings = replace_pii(FormatPreservingCipher(KEY), f"é {value}. End")
    pseudonym = text[2:-5]
    assert findings == [(kind, 2, 2 + len(value))] and text == f"é {pseudonym}. End"
    assert shape(pseudonym) == shape(value) and is_valid(pseudonym)
    assert len({value, pseudonym, replaced(value, b"another key")}) == 3


def test_pseudonyms_are_consistent_across_formats():
    assert replaced("4111-1111-1111-1111").replace("-", "") == replaced(
        "4111111111111111"
    )
    assert replaced("JO@EXAMPLE.COM").lower() == replaced("jo@example.com")
    assert re.sub(r"\D", "", replaced("+1 (202) 555-0143"))[1:] == replaced(
        "202-555-0143"
    ).replace("-", "")
    date_formats = ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %b %Y")
    assert (
        len(
            {
                datetime.strptime(replaced(date(2001, 3, 4).strftime(fmt)), fmt)
                for fmt in date_formats
            }
        )
        == 1
    )


def test_replaces_only_the_secret_value():
    secret = "0123456789abcdef" * 20
    assert re.fullmatch(
        f'token = "(?!{secret[:16]})[0-9a-f]{{320}}"', replaced(f'token = "{secret}"')
    )


def test_values_that_fail_validation_are_unchanged():
    text = """2023-02-29, 13/13/2020, 300.1.1.1, 1.2.3.4.5, 666-12-3456, DE00370400440532013000, 1234567890123,
        0.4111111111111111, version 2.0 of 1999, a@b, token: unbelievably"""
    assert replace_pii(FormatPreservingCipher(KEY), text) == (text, [])


def test_handles_edge_case_rows_and_is_consistent_across_documents(spark):
    long_text = f"{generate_text(1, 200_000)} {'a.' * 50_000} {'7' * 50_000} "
    texts = ["mail jo@example.com", f"{long_text}jo@example.com", *EDGE_CASE_TEXTS]
    result_df = pseudonymize(
        with_conflicting_columns(documents(spark, texts * 2, [None] * 18), "findings"),
        KEY,
    )
    assert "Exchange" not in get_physical_plan(result_df)
    pseudonym = replaced("jo@example.com")
    expected = [
        (f"mail {pseudonym}", [("email", 5, 19)]),
        (long_text + pseudonym, [("email", len(long_text), len(long_text) + 14)]),
    ]
    expected += [(text, []) for text in EDGE_CASE_TEXTS]
    assert result_df.collect() == [
        (None, text, *CONFLICTING_COLUMNS, findings) for text, findings in expected * 2
    ]
    assert rows(pseudonymize(documents(spark, []), KEY)) == []


def test_query_replaces_all_pii_in_sample_data_and_preserves_other_text(
    spark, sample_dir
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+(?:\.\d+){3}|\+1 \(\d{3}\) \d{3}-\d{4}|\b[\da-f]{40}\b|\b\d{16}\b",
        re.I,
    )
    texts = load_sample_texts(sample_dir)
    for doc_id, text, count, _ in rows(queries.pseudonymized_texts(spark, sample_dir)):
        original_pii = pii_pattern.findall(texts[doc_id])
        assert count == len(original_pii) and not set(original_pii) & set(
            pii_pattern.findall(text)
        )
        assert pii_pattern.sub("", text) == pii_pattern.sub("", texts[doc_id])
