from __future__ import annotations

import random
import statistics
from datetime import date, datetime
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN
from varvelake.functions import arrays, dates, numbers, text


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, values, dtype="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {dtype}")
        return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]

    return apply


def test_strip_and_title_case_match_python(evaluate):
    rng = random.Random(0)
    characters = "aZçÃßǆªﬁя1_'-中📦\N{COMBINING ACUTE ACCENT}\N{ZERO WIDTH SPACE}"
    alphabet = characters * 3 + text.WHITESPACE
    strings = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(3_000)
    ]
    strings += ["a_ b", "a__  _b_", "_ ", "$0 a\\b"]
    assert evaluate(text.strip, [*strings, None]) == [*map(str.strip, strings), None]
    assert evaluate(text.title_case, [*strings, None]) == [
        *map(str.title, strings),
        None,
    ]


def test_long_strings_are_not_truncated(evaluate):
    long_string = " o'neill" + " " * 200_000 + "são-luís " * 20_000
    assert evaluate(lambda x: text.title_case(text.strip(x)), [long_string]) == [
        long_string.strip().title()
    ]


@pytest.mark.parametrize(
    ("source", "target", "round_fractions", "cases"),
    [
        (
            "double",
            "int",
            True,
            {2.5: 2, 3.5: 4, -2.5: -2, 2.7: 3, 1e12: None, NAN: None},
        ),
        ("double", "int", False, {2.0: 2, 2.5: None, INF: None, None: None}),
        (
            "string",
            "int",
            True,
            {"2.5": 3, "-2.5": -3, "1e2": 100, " 7 ": 7, "3e9": None},
        ),
        (
            "string",
            "int",
            False,
            {"03": 3, "3.0": 3, "1e1": 10, "3.5": None, "2147483648": None},
        ),
        (
            "string",
            "bigint",
            False,
            {"9007199254740993": 2**53 + 1, "1e99": None, "": None},
        ),
        (
            "string",
            "double",
            False,
            {"+.5": 0.5, "1d": None, "NaN": None, "1e999": None},
        ),
        (
            "string",
            "date",
            False,
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None},
        ),
        ("bigint", "string", False, {7: "7"}),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_convert(evaluate, configure, ansi, source, target, round_fractions, cases):
    configure("spark.sql.ansi.enabled", ansi)
    convert = partial(numbers.convert, source=source, target=target)
    converted = evaluate(
        partial(convert, round_fractions=round_fractions), cases, source
    )
    assert converted == list(cases.values())


def test_percentage_rounds_half_to_even(evaluate):
    pairs = [
        (numerator, denominator)
        for denominator in (3, 800, 4_000, 20_000)
        for numerator in range(4)
    ]
    pairs += [(10**9 + offset, 2 * 10**13) for offset in (-1, 0, 1)]
    expected = [
        float(round(Fraction(100 * numerator, denominator), 2))
        for numerator, denominator in pairs
    ]
    actual = evaluate(
        lambda x: numbers.percentage(x[0], x[1]), [*pairs, (0, 0)], "array<bigint>"
    )
    assert actual == [*expected, None]


def test_day_of_parses_only_valid_iso_date_prefix(evaluate):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "0000-01-01",
        " 2024-02-29",
        "",
        None,
    ]
    parsed_dates = evaluate(
        dates.day_of, ["2024-02-29", "2024-02-29T23:59:59-03:00", *invalid_dates]
    )
    assert parsed_dates == [date(2024, 2, 29)] * 2 + [None] * len(invalid_dates)


def test_day_of_week_ranges_from_sunday_0_to_saturday_6(evaluate):
    days = [date(2024, 1, 7), date(2024, 1, 6)]
    assert evaluate(
        lambda x: dates.calendar_attributes(x)["dia_semana"], days, "date"
    ) == [0, 6]


def test_load_timestamps_ignore_session_time_zone(evaluate, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 5)
    assert evaluate(dates.load_stamp, [dst_gap_timestamp], "timestamp_ntz") == [
        "20240310_023005"
    ]
    paths = [
        "a_20240310_023005.json",
        "a_20240310_023060.json",
        "20240310_023005_a.json",
    ]
    assert evaluate(dates.load_time_in_path, paths) == [dst_gap_timestamp, None, None]


def test_array_mean_and_median(evaluate):
    series = [[1.0], [1.0, 4.0], [1.0, 2.0, 9.0], [0.1] * 7]
    assert evaluate(arrays.array_mean, series, "array<double>") == [1.0, 2.5, 4.0, 0.1]
    medians = evaluate(arrays.sorted_array_median, [*series, []], "array<double>")
    assert medians == [*map(statistics.median, series), None]
