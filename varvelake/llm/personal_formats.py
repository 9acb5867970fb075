"""PII formats: detection patterns, validation and format-preserving pseudonymization."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from ipaddress import AddressValueError, IPv6Address
from string import ascii_lowercase, ascii_uppercase, digits

from varvelake.llm.feistel import FeistelPermuter

# Month names as they appear in dates in each language.
_ENGLISH_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_FRENCH_MONTHS = (
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
).split()
_GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
).split()
_SPANISH_MONTHS = (
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()

# Full and three-letter English month names, in title case and uppercase.
_ENGLISH_MONTH_VARIANTS = [
    [convert_case(name[:length]) for name in _ENGLISH_MONTHS]
    for length in (None, 3)
    for convert_case in (str.title, str.upper)
]
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}

# The range of dates treated as PII.
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

# Valid area, group and serial numbers for US Social Security numbers.
_SSN_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# Value ranges for IPv4 octets with one, two and three digits.
_OCTET_RANGES = (range(10), range(10, 100), range(100, 256))

# Value ranges for IPv6 groups with one to four significant digits.
_HEX_GROUP_RANGES = [range(16**size, 16 ** (size + 1)) for size in range(4)]

# Country codes by IBAN length, as registered under ISO 13616.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``replace`` returns the pseudonym for a ``pattern`` match, or None if invalid.

    A match must lie within a single line and contain a digit or ``@``.
    """

    kind: str
    pattern: re.Pattern
    replace: Callable[[re.Match, FeistelPermuter], str | None]


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so it does not match inside a word or a longer number."""
    return re.compile(
        rf"(?<!\w)(?<!\d[.-])(?:{pattern})(?:(?=T\d)|(?!\w)(?![.-]\d))", re.ASCII
    )


def _filter_chars(text: str, alphabet: str) -> str:
    return "".join(character for character in text if character in alphabet)


def _replace_chars(text: str, alphabet: str, replacements: Iterable[str]) -> str:
    """Replace the ``alphabet`` characters of ``text`` in order, preserving separators."""
    replacement_iter = iter(replacements)
    return "".join(
        next(replacement_iter) if character in alphabet else character
        for character in text
    )


def _get_symbol_alphabets(
    symbols: Iterable, alphabets: Sequence[Sequence]
) -> list[Sequence]:
    return [
        next(alphabet for alphabet in alphabets if symbol in alphabet)
        for symbol in symbols
    ]


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit that completes a card number."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02d}"


def _pseudonymize_email(match: re.Match, permuter: FeistelPermuter) -> str:
    """Pseudonymize an email address, preserving its TLD, digit positions, case and punctuation."""
    name, dot, tld = match[0].rpartition(".")
    alphabet = ascii_lowercase + ascii_uppercase + digits
    chars = _filter_chars(name, alphabet)
    permuted = permuter.symbols(
        chars.lower(),
        _get_symbol_alphabets(chars.lower(), [ascii_lowercase, digits]),
        "email",
    )
    case_matched = (
        new.upper() if old.isupper() else new for old, new in zip(chars, permuted)
    )
    return _replace_chars(name, alphabet, case_matched) + dot + tld


def _pseudonymize_iban(match: re.Match, permuter: FeistelPermuter) -> str | None:
    compact = match[0].replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if len(compact) < 15 or check_digits != iban_check_digits(country, account):
        return None
    alphabets = _get_symbol_alphabets(account, [digits, ascii_uppercase])
    permuted = "".join(permuter.symbols(account, alphabets, f"iban {country}"))
    return _replace_chars(
        match[0],
        digits + ascii_uppercase,
        country + iban_check_digits(country, permuted) + permuted,
    )


def _pseudonymize_card(match: re.Match, permuter: FeistelPermuter) -> str | None:
    """Pseudonymize a card number, preserving the first digit (the major industry identifier)."""
    number = _filter_chars(match[0], digits)
    industry, account = number[0], number[1:-1]
    if luhn_check_digit(number[:-1]) != number[-1]:
        return None
    permuted = permuter.symbols(account, [digits] * len(account), f"card {industry}")
    payload = industry + "".join(permuted)
    return _replace_chars(match[0], digits, payload + luhn_check_digit(payload))


def _pseudonymize_ssn(match: re.Match, permuter: FeistelPermuter) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if not all(part in allowed for part, allowed in zip(parts, _SSN_RANGES)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*permuter.symbols(parts, _SSN_RANGES, "ssn"))


def _pseudonymize_ipv4(match: re.Match, permuter: FeistelPermuter) -> str | None:
    octets = [int(part) for part in match[0].split(".")]
    if max(octets) > 255 or ".".join(map(str, octets)) != match[0]:
        return None
    return ".".join(
        map(
            str,
            permuter.symbols(
                octets, _get_symbol_alphabets(octets, _OCTET_RANGES), "ipv4"
            ),
        )
    )


def _pseudonymize_ipv6(match: re.Match, permuter: FeistelPermuter) -> str | None:
    """Pseudonymize an IPv6 address, preserving the first (registry) group and all optional zeros."""
    try:
        IPv6Address(match[0])
    except AddressValueError:
        return None
    registry, *groups = match[0].split(":")
    values = [value for value in (int(group or "0", 16) for group in groups) if value]
    permuted = iter(
        permuter.symbols(
            values, _get_symbol_alphabets(values, _HEX_GROUP_RANGES), "ipv6"
        )
    )
    groups = [
        f"{next(permuted):0{len(group)}x}" if group.strip("0") else group
        for group in groups
    ]
    address = ":".join([registry, *groups])
    return address.upper() if match[0].isupper() else address


def _pseudonymize_nanp_phone(match: re.Match, permuter: FeistelPermuter) -> str:
    """Pseudonymize a NANP number. A valid first digit (2-9) of an area code or exchange stays valid."""
    number = _filter_chars(match[0], digits)
    prefix, national = number[:-10], number[-10:]
    alphabets = [digits] * 10
    alphabets[0], alphabets[3] = _get_symbol_alphabets(
        national[0] + national[3], ["01", "23456789"]
    )
    return _replace_chars(
        match[0], digits, [*prefix, *permuter.symbols(national, alphabets, "phone")]
    )


def _pseudonymize_international_phone(
    match: re.Match, permuter: FeistelPermuter
) -> str | None:
    """Pseudonymize a phone number, preserving the first two digits (most or all of the country code)."""
    number = _filter_chars(match[0], digits)
    if not 8 <= len(number) <= 15:
        return None
    prefix, rest = number[:2], number[2:]
    permuted = permuter.symbols(rest, [digits] * len(rest), f"phone {prefix}")
    return _replace_chars(match[0], digits, [*prefix, *permuted])


def _pseudonymize_date(
    spellings: Sequence[list[str]], match: re.Match, permuter: FeistelPermuter
) -> str | None:
    """Pseudonymize a date, taking any month name from the first matching list in ``spellings``.

    Days after the 12th map to days after the 12th, so the day/month order is parsed the same way.
    """
    month_names = next((names for names in spellings if match["month"] in names), None)
    month = (
        month_names.index(match["month"]) + 1 if month_names else int(match["month"])
    )
    day = int(match["day"])
    month_first = (
        month > 12 and match.start("day") == match.start() and "." not in match[0]
    )
    try:
        original = date(
            int(match["year"]), *((day, month) if month_first else (month, day))
        )
    except ValueError:
        return None
    permuted = original
    while permuted == original or (permuted.day > 12) != (original.day > 12):
        index = permuter.number(
            _DATE_ORDINALS.index(permuted.toordinal()), len(_DATE_ORDINALS), "date"
        )
        permuted = date.fromordinal(_DATE_ORDINALS[index])
    day, month = (
        (permuted.month, permuted.day)
        if month_first
        else (permuted.day, permuted.month)
    )
    width = min(len(match["day"]), len(match["month"]))
    if month_names and not match["day"].startswith("0"):
        width = 1
    fields = {
        "year": str(permuted.year),
        "month": month_names[month - 1] if month_names else str(month).zfill(width),
        "day": str(day).zfill(width),
    }
    if match.groupdict().get("ending"):
        fields["ending"] = _ORDINAL_SUFFIXES.get(day, "th")
    if "premier" in match.groupdict():
        fields["premier"] = "er" if fields["day"] == "1" else ""
    text = match[0]
    for name in sorted(fields, key=match.start, reverse=True):
        start, end = (position - match.start() for position in match.span(name))
        text = text[:start] + fields[name] + text[end:]
    return text


def _build_date_format(template: str, spellings: Sequence[list[str]]) -> PiiFormat:
    month_pattern = "|".join(name for names in spellings for name in names)
    pattern = _compile_with_boundaries(
        template.replace("MONTH", f"(?P<month>{month_pattern})")
    )
    return PiiFormat("date", pattern, partial(_pseudonymize_date, spellings))


def _build_iban_pattern() -> str:
    """Build the IBAN regex. Known countries match a fixed length to exclude trailing capitals or digits."""
    country_patterns = [
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    fallback_pattern = r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
    return (
        r"(?=[A-Z]{2}\d\d)(?:" + "|".join([*country_patterns, fallback_pattern]) + ")"
    )


_YEAR_PATTERN = r"(?P<year>(?:19|20)\d\d)"
_DAY_PATTERN = r"(?P<day>\d\d?)"
_ORDINAL_DAY_PATTERN = f"{_DAY_PATTERN}(?P<ending>st|nd|rd|th)?"

# Maps each date regex template to the month names substituted for its MONTH placeholder.
_DATE_PATTERNS = {
    rf"{_YEAR_PATTERN}(?P<mark>[./-])(?P<month>\d\d)(?P=mark)(?P<day>\d\d)": [],
    rf"{_DAY_PATTERN}(?P<mark>[./-])(?P<month>\d\d?)(?P=mark){_YEAR_PATTERN}": [],
    rf"{_DAY_PATTERN}-MONTH-{_YEAR_PATTERN}": _ENGLISH_MONTH_VARIANTS,
    rf"{_ORDINAL_DAY_PATTERN}(?: of)? MONTH\.?,? {_YEAR_PATTERN}": _ENGLISH_MONTH_VARIANTS,
    rf"(?=[A-Z])MONTH\.? {_ORDINAL_DAY_PATTERN},? {_YEAR_PATTERN}": _ENGLISH_MONTH_VARIANTS,
    rf"{_DAY_PATTERN}(?P<premier>er|) MONTH {_YEAR_PATTERN}": [_FRENCH_MONTHS],
    rf"{_DAY_PATTERN}\. ?MONTH {_YEAR_PATTERN}": [_GERMAN_MONTHS],
    rf"{_DAY_PATTERN} de MONTH del? {_YEAR_PATTERN}": [_SPANISH_MONTHS],
}
_PUBLIC_IPV6_PATTERN = r"[23][\dA-Fa-f]{3}(?:::?[\dA-Fa-f]{1,4}){2,7}"
_EMAIL_PATTERN = r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}"
_CARD_PATTERN = r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
_NANP_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
)

# Order matters: earlier matches are masked from later formats, so variable-length formats come last.
PII_FORMATS = (
    PiiFormat("email", re.compile(_EMAIL_PATTERN), _pseudonymize_email),
    PiiFormat(
        "iban", _compile_with_boundaries(_build_iban_pattern()), _pseudonymize_iban
    ),
    PiiFormat(
        "ipv6", _compile_with_boundaries(_PUBLIC_IPV6_PATTERN), _pseudonymize_ipv6
    ),
    PiiFormat(
        "ipv4", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4
    ),
    PiiFormat(
        "phone", _compile_with_boundaries(_NANP_PHONE_PATTERN), _pseudonymize_nanp_phone
    ),
    PiiFormat("card", _compile_with_boundaries(_CARD_PATTERN), _pseudonymize_card),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    *(
        _build_date_format(template, spellings)
        for template, spellings in _DATE_PATTERNS.items()
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){4,12}"),
        _pseudonymize_international_phone,
    ),
)
