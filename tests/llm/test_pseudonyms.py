"""Tests for PII pseudonymization. All personal data is synthetic or a published test value."""

from __future__ import annotations

import re
from datetime import date, datetime
from ipaddress import IPv6Address

import pytest

from tests.llm.support import TEXT_SCHEMA, create_df, random_text
from tests.support import assert_rows_equal, get_physical_plan, to_tuples
from varvelake.llm import personal_formats
from varvelake.llm.feistel import FeistelPermuter
from varvelake.llm.pseudonyms import (
    KEY_SETTING,
    pseudonymize,
    rewrite_text,
    get_session_key,
)

KEY = b"made up for the test"
YEARS = range(1900, 2100)
VALUES = {
    "4111111111111111": "card",
    "5500 0000 0000 0004": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "BE68 5390 0754 7034": "iban",
    "078-05-1120": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.14": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "2001:0DB8:0000:0000:00AB:FF00:0042:8329": "ipv6",
    "Jo.Doe7@mail.example.com": "email",
    "1984-02-29": "date",
    "31.12.1999": "date",
    "12/31/1999": "date",
    "March 3, 1984": "date",
    "3 March 1984": "date",
    "1984/02/29": "date",
    "29-02-1984": "date",
    "March 3rd, 1984": "date",
    "22nd of March 1984": "date",
    "Mar. 3, 1984": "date",
    "13-MAR-1984": "date",
    "1er août 1984": "date",
    "14 février 1984": "date",
    "3. März 1984": "date",
    "23. April 1984": "date",
    "3 de marzo de 1984": "date",
}


def pseudonymize_text(text: str, key: bytes = KEY) -> str:
    return rewrite_text(text, FeistelPermuter(key))[0]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("size", [2, 3, 10, 257, 1000])
def test_permutation_is_invertible_and_has_no_fixed_points(size):
    outputs = [
        FeistelPermuter(KEY).number(value, size, "tweak") for value in range(size)
    ]
    assert sorted(outputs) == list(range(size))
    assert all(output != value for value, output in enumerate(outputs))
    inverse = FeistelPermuter(KEY, undo=True)
    assert [inverse.number(output, size, "tweak") for output in outputs] == list(
        range(size)
    )


@pytest.mark.parametrize("value", VALUES)
def test_pseudonym_is_valid_format_preserving_and_reversible(value):
    original = f"é\nsee ({value}), or {value}."
    text, spans = rewrite_text(original, FeistelPermuter(KEY))
    (pseudonym,) = {text[start:end] for _, start, end in spans}
    assert [pii_type for pii_type, _, _ in spans] == [VALUES[value]] * 2
    assert text == original.replace(value, pseudonym) and pseudonym != value
    assert VALUES[value] in ("date", "ipv6") or shape(pseudonym) == shape(value)
    assert rewrite_text(text, FeistelPermuter(KEY, undo=True))[0] == original
    assert pseudonymize_text(value, b"another key") != pseudonym


def test_dates_preserve_language_and_map_to_same_day():
    source_date = date.fromisoformat(
        rewrite_text("1990-03-01", FeistelPermuter(KEY, undo=True))[0]
    )
    formats = {
        "1er mars 1990": ("{} {} {}", personal_formats._FRENCH_MONTHS),
        "1. März 1990": ("{}. {} {}", personal_formats._GERMAN_MONTHS),
        "1 de marzo de 1990": ("{} de {} de {}", personal_formats._SPANISH_MONTHS),
    }
    for expected, (fmt, months) in formats.items():
        assert (
            pseudonymize_text(
                fmt.format(
                    source_date.day, months[source_date.month - 1], source_date.year
                )
            )
            == expected
        )
    invalid_dates = "30 février 1984, 31. Juni 1984, 0 de mayo de 1984"
    assert pseudonymize_text(invalid_dates) == invalid_dates


def test_check_digits_are_recomputed():
    card = [int(digit) for digit in reversed(pseudonymize_text("4111111111111111"))]
    assert (
        sum(card[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[1::2])
    ) % 10 == 0
    iban = pseudonymize_text("DE89370400440532013000")
    assert iban[:2] == "DE" and int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(text: str) -> str:
        return re.sub(r"\D", "", pseudonymize_text(text))

    assert get_pseudonym_digits("4111 1111 1111 1111") == get_pseudonym_digits(
        "4111111111111111"
    )
    assert get_pseudonym_digits("+1 (202) 555-0143")[1:] == get_pseudonym_digits(
        "202-555-0143"
    )
    assert pseudonymize_text("JO@Example.com").lower() == pseudonymize_text(
        "jo@example.com"
    )
    expected_date = date.fromisoformat(pseudonymize_text("1999-12-31T10:00")[:10])
    for fmt in [
        "%m/%d/%Y",
        "%m-%d-%Y",
        "%Y/%m/%d",
        "%d %B %Y",
        "%d-%b-%Y",
        "%b %d, %Y",
    ]:
        assert (
            datetime.strptime(
                pseudonymize_text(f"{date(1999, 12, 31):{fmt}}"), fmt
            ).date()
            == expected_date
        )
    address = IPv6Address("2001:db8::ab:42")
    compressed = pseudonymize_text(address.compressed)
    exploded = pseudonymize_text(address.exploded.upper())
    assert IPv6Address(compressed) == IPv6Address(exploded) and len(compressed) == len(
        address.compressed
    )


@pytest.mark.parametrize("after", ["EUR", "BIC GKCCBEBB", "2024", "12"])
@pytest.mark.parametrize("iban", ["BE68 5390 0754 7034", "ES9121000418450200051332"])
def test_iban_match_ends_at_country_specific_length(iban, after):
    assert (
        pseudonymize_text(f"{iban} {after}")
        == f"{pseudonymize_text(iban)} {after}"
        != f"{iban} {after}"
    )


def test_ordinal_suffix_matches_pseudonymized_day():
    days = {
        pseudonymize_text(f"{day}th June {year}").split()[0]
        for day in (4, 14)
        for year in YEARS
    }
    assert {"1st", "2nd", "3rd", "11th", "12th", "13th", "21st", "22nd", "23rd"} < days
    assert len(days) == len({day[:-2] for day in days})


def test_adjacent_values_are_pseudonymized_independently():
    for first in VALUES:
        for second in VALUES:
            assert (
                pseudonymize_text(f"{first} {second}")
                == f"{pseudonymize_text(first)} {pseudonymize_text(second)}"
            )


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112 fails its check, as does DE88370400440532013000",
        "666-12-3456, 256.1.1.1, 1.2.3.4.5 and 2023-02-30 cannot exist",
        "Version 2.0 of 1984 costs 1,234.56 at 12:30, says @someone",
        "x4111111111111111 and 0.4111111111111111",
        "rows[2000::2] at 2024:01:15, 2001:db8::1::2, 1999/31/12 and 31.12/1999",
    ],
)
def test_non_pii_numbers_are_unchanged(text):
    assert rewrite_text(text, FeistelPermuter(KEY)) == (text, [])


def test_edge_case_rows(spark, configure):
    configure(KEY_SETTING, KEY.decode())
    long_text = f"{random_text(200_000, 0)} {'7' * 10**5} {'a' * 10**5}@ 192.0.2.14"
    texts = [None, "", "nothing", "at 192.0.2.14", "at 192.0.2.14", long_text]
    schema = f"{TEXT_SCHEMA}, rewritten int, pseudonyms int"
    df = create_df(spark, [(None, text, 1, 2) for text in texts], schema)
    result_df = pseudonymize(df, get_session_key(spark))
    assert "Exchange" not in get_physical_plan(result_df)
    replaced = [
        text and text.replace("192.0.2.14", pseudonymize_text("192.0.2.14"))
        for text in texts
    ]
    expected = [(new, 1, int(new != old)) for old, new in zip(texts, replaced)]
    assert_rows_equal(
        result_df.selectExpr("text", "rewritten", "size(pseudonyms)"), expected
    )
    assert_rows_equal(
        pseudonymize(result_df, KEY, undo=True).select("text"), df.select("text")
    )
    assert to_tuples(pseudonymize(create_df(spark, []), KEY)) == []
