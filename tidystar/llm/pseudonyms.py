"""Format-preserving pseudonymization of PII using a keyed Feistel permutation.

A value that passes validation is mapped to its index among all values of its format, then replaced by the value at
the permuted index. With the same key, equal values get the same pseudonym across documents and runs. Distinct values
never collide, and no lookup table of original values is stored.
"""

import hashlib
import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tidystar.llm.workers import make_text_udf

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
_FEISTEL_ROUNDS = 10
_CHARS_PER_CHUNK = 128

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = "|".join([*_MONTHS, *(month[:3] for month in _MONTHS)])
_LETTERS_AND_DIGITS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_FIELD_DOMAINS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# If two formats match at the same position, the first takes precedence. Secrets are detected by the preceding key name.
_PII_PATTERN = re.compile(
    rf"""(?<![A-Za-z0-9])(?:
        (?i:token|secret|password|passwd|api[_-]?key)["']?\ ?[=:]\ ?["']?
            (?P<secret>(?=[A-Za-z_+/-]{{0,64}}[0-9])[A-Za-z0-9_+/-]{{12,}})
      | (?<![\w.%+-])(?P<email>[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{{2,}})
      | (?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:[A-Z0-9]{{11,30}}|(?:\ [A-Z0-9]{{4}}){{2,7}}(?:\ [0-9]{{1,3}})?))
      | (?P<date>[0-9]{{4}}(?P<dash>[-/])[0-9]{{2}}(?P=dash)[0-9]{{2}}
          | [0-9]{{1,2}}(?P<dot>[-/.])[0-9]{{1,2}}(?P=dot)[0-9]{{4}}
          | (?:{_MONTH_PATTERN})\ [0-9]{{1,2}},\ [0-9]{{4}} | [0-9]{{1,2}}\ (?:{_MONTH_PATTERN})\ [0-9]{{4}})
      | (?<![0-9]\.)(?P<ip_address>[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}})(?!\.[0-9])
      | (?P<ssn>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})
      | (?<![0-9]\.)(?P<card>[0-9]{{13,19}}
          | [0-9]{{4}}(?P<gap>[ -])(?:[0-9]{{4}}(?P=gap)[0-9]{{4}}(?P=gap)[0-9]{{4}}|[0-9]{{6}}(?P=gap)[0-9]{{5}}))
      | (?P<phone>(?:\+1[ .-]?)?(?:\([0-9]{{3}}\)\ ?|[0-9]{{3}}[.-])[0-9]{{3}}[.-][0-9]{{4}}
          | \+[1-9](?:[ .-]?[0-9]){{7,14}})
    )(?:(?![A-Za-z0-9])|(?=T[0-9]{{2}}:))""",
    re.VERBOSE,
)
_PREFILTER_PATTERN = "[0-9@]"

_FINDING_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = (
    "text string, findings array<struct<kind: string, start: bigint, end: bigint>>"
)


@dataclass(frozen=True, repr=False)
class FormatPreservingCipher:
    """Keyed permutations. ``tweak`` identifies the format, so that different formats are permuted independently."""

    key: bytes

    def number(self, value: int, size: int, tweak: str, backwards: bool = False) -> int:
        """Permute ``value`` within ``range(size)`` by cycle-walking a Feistel network over the next perfect square."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{size:x}:".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(f"{round_index}:{half:x}".encode())
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 16), "big")

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_FEISTEL_ROUNDS):
                if backwards:
                    left, right = (
                        right - round_function(_FEISTEL_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            if (value := left * modulus + right) < size:
                return value

    def fields(self, values: Sequence, domains: Sequence[Sequence], tweak: str) -> list:
        """Jointly permute one value from each domain by encoding them as a mixed-radix number."""
        number, size = 0, 1
        for value, domain in zip(values, domains):
            number = number + size * domain.index(value)
            size = size * len(domain)
        number = self.number(number, size, tweak)
        permuted = []
        for domain in domains:
            number, index = divmod(number, len(domain))
            permuted.append(domain[index])
        return permuted

    def characters(
        self, text: str, tweak: str, alphabets: Sequence[str] = _LETTERS_AND_DIGITS
    ) -> str:
        """Encrypt ``text``, keeping each character in its alphabet. Characters outside ``alphabets`` are unchanged."""
        alphabet_by_char = {
            char: alphabet for alphabet in alphabets for char in alphabet
        }
        plaintext = [char for char in text if char in alphabet_by_char]
        ciphertext = []
        for start in range(0, len(plaintext), _CHARS_PER_CHUNK):
            chunk = plaintext[start : start + _CHARS_PER_CHUNK]
            chained_tweak = tweak + "".join(ciphertext[-_CHARS_PER_CHUNK:])
            ciphertext += self.fields(
                chunk, [alphabet_by_char[char] for char in chunk], chained_tweak
            )
        replacements = iter(ciphertext)
        return "".join(
            next(replacements) if char in alphabet_by_char else char for char in text
        )


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the two check digits are valid."""
    return (
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "))
        % 97
    )


def _pseudonymize_card(cipher: FormatPreservingCipher, number: str) -> str | None:
    """Pseudonymize a card number, preserving its Luhn remainder.

    A 16-digit number with an invalid check digit is likely a mistyped card, so it is pseudonymized too.
    """
    remainder = luhn_remainder(number)
    if remainder and sum(map(str.isdigit, number)) != 16:
        return None
    payload = cipher.characters(number[:-1], "card")
    return f"{payload}{(remainder - luhn_remainder(payload + '0')) % 10}"


def _pseudonymize_iban(cipher: FormatPreservingCipher, iban: str) -> str | None:
    if iban_remainder(iban) != 1 or not 2 <= int(iban[2:4]) <= 98:
        return None
    account = cipher.characters(iban[4:], "iban")
    return f"{iban[:2]}{98 - iban_remainder(f'{iban[:2]}00{account}'):02}{account}"


def _pseudonymize_date(cipher: FormatPreservingCipher, text: str) -> str | None:
    """Pseudonymize a date. Ambiguous dates are parsed month-first if slash-separated, and day-first otherwise."""
    parts = re.split(r"(\W+)", text)
    fields = parts[::2]
    month_abbrs = [month[:3] for month in _MONTHS]
    numbers = [
        int(field) if field.isdigit() else month_abbrs.index(field[:3]) + 1
        for field in fields
    ]
    month_first = fields[0].isalpha() or parts[1] == "/" and numbers[0] <= 12
    field_order = (
        ("month", "day", "year")
        if month_first
        else ("day", "month", "year")[:: -1 if numbers[0] > 99 else 1]
    )
    try:
        value = date(**dict(zip(field_order, numbers)))
    except ValueError:
        return None
    if not FIRST_DAY <= value <= LAST_DAY:
        return None
    day_offset = cipher.number(
        (value - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date"
    )
    value = date.fromordinal(FIRST_DAY.toordinal() + day_offset)
    month = _MONTHS[value.month - 1]
    parts[::2] = [
        (
            str(getattr(value, unit)).zfill(len(field))
            if field.isdigit()
            else month if field in _MONTHS else month[:3]
        )
        for unit, field in zip(field_order, fields)
    ]
    return "".join(parts)


def _pseudonymize_ip_address(
    cipher: FormatPreservingCipher, address: str
) -> str | None:
    octets, domains = zip(
        *((int(octet), _OCTET_RANGES[len(octet)]) for octet in address.split("."))
    )
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.fields(octets, domains, "ip_address")))


def _pseudonymize_ssn(cipher: FormatPreservingCipher, number: str) -> str | None:
    fields = [int(field) for field in number.split("-")]
    if not all(field in domain for field, domain in zip(fields, _SSN_FIELD_DOMAINS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.fields(fields, _SSN_FIELD_DOMAINS, "ssn"))


def _pseudonymize_phone(cipher: FormatPreservingCipher, number: str) -> str:
    """Pseudonymize a phone number, preserving a leading plus sign and the world zone digit after it."""
    prefix_length = 2 * number.startswith("+")
    return number[:prefix_length] + cipher.characters(number[prefix_length:], "phone")


def _pseudonymize_email(cipher: FormatPreservingCipher, address: str) -> str:
    """Pseudonymize an email address case-insensitively. Hosts map consistently and the top-level domain is kept."""
    lowercased = address.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    mailbox, host, tld = re.fullmatch(r"(.*)@(.*)\.(.*)", lowercased).groups()
    pseudonym = f"{cipher.characters(mailbox, f'mailbox at {host}')}@{cipher.characters(host, 'host')}.{tld}"
    return "".join(
        char.upper() if original.isupper() else char
        for original, char in zip(address, pseudonym)
    )


def _pseudonymize_secret(cipher: FormatPreservingCipher, secret: str) -> str:
    for hex_alphabet in ("0123456789abcdef", "0123456789ABCDEF"):
        if not secret.strip(hex_alphabet):
            return cipher.characters(secret, "secret", [hex_alphabet])
    return cipher.characters(secret, "secret")


# Each function returns the value's pseudonym, or None if the value fails validation.
PSEUDONYMIZERS: dict[str, Callable[[FormatPreservingCipher, str], str | None]] = {
    "secret": _pseudonymize_secret,
    "email": _pseudonymize_email,
    "iban": _pseudonymize_iban,
    "date": _pseudonymize_date,
    "ip_address": _pseudonymize_ip_address,
    "ssn": _pseudonymize_ssn,
    "card": _pseudonymize_card,
    "phone": _pseudonymize_phone,
}


def replace_pii(
    cipher: FormatPreservingCipher, text: str
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the ``(kind, start, end)`` of each pseudonym in it."""
    parts = []
    findings = []
    last_end = 0
    offset_shift = 0
    pos = 0
    while match := _PII_PATTERN.search(text, pos):
        kind, pos = match.lastgroup, match.start() + 1
        if (pseudonym := PSEUDONYMIZERS[kind](cipher, match[kind])) is not None:
            start, pos = match.span(kind)
            parts += [text[last_end:start], pseudonym]
            findings.append(
                (kind, start + offset_shift, start + offset_shift + len(pseudonym))
            )
            last_end = pos
            offset_shift = offset_shift + len(pseudonym) - (pos - start)
    return "".join([*parts, text[last_end:]]), findings


def pseudonymize(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """Replace PII throughout each text with pseudonyms derived from ``key``, without a shuffle.

    ``PSEUDONYMIZERS`` defines the supported kinds. Numbers and dates that fail validation, such as 30 February or an
    octet of 300, are not treated as PII and are left unchanged. The ``findings`` column lists each pseudonym's kind
    and span in the new text (in code points, end-exclusive), and overwrites any existing column of that name. Other
    columns pass through.

    Null and empty texts are returned unchanged, with no findings. Rows are processed independently, so duplicate rows
    get the same result and empty input gives an empty result.
    """
    if not key:
        raise ValueError("the key must not be empty")
    cipher = FormatPreservingCipher(key)

    def pseudonymize_batch(texts: pa.Array) -> pa.StructArray:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        replaced = [
            replace_pii(cipher, text)
            for text in texts.filter(candidate_mask).to_pylist()
        ]
        new_texts = pc.replace_with_mask(
            texts, candidate_mask, pa.array([text for text, _ in replaced], texts.type)
        )
        findings_iter = (findings for _, findings in replaced)
        findings = pa.array(
            [
                next(findings_iter) if is_candidate else []
                for is_candidate in candidate_mask.to_pylist()
            ],
            pa.list_(_FINDING_TYPE),
        )
        return pa.StructArray.from_arrays([new_texts, findings], ["text", "findings"])

    result = make_text_udf(docs.sparkSession, pseudonymize_batch, _RESULT_SCHEMA)(
        text_column
    )
    text = when(col(text_column).isNotNull(), result["text"])
    return docs.withColumns({text_column: text, "findings": result["findings"]})
