"""Edge case tests for scalar column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from seriesflow.functions import dates, numbers, text
from tests.builders import make_dataframe


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of `cases` to its value, and null to null."""

    def assert_cases(function, cases, data_type="string"):
        cases = {**cases, None: None}
        input_df = make_dataframe(
            spark, f"value {data_type}", [(value,) for value in cases]
        )
        results = [
            row[0] for row in input_df.select(function(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


@pytest.mark.parametrize(
    ("layout", "valid", "invalid"),
    [
        (
            dates.ISO_DATE,
            {"2020-02-29": date(2020, 2, 29), "1582-10-10": date(1582, 10, 10)},
            [
                "2021-02-29",
                "2021-2-3",
                "2021-02-03 ",
                "2021-02-03\n",
                "2021-02-03T1",
                "0000-01-01",
            ],
        ),
        (
            dates.DOTTED_DATE,
            {"03.01.2010": date(2010, 1, 3), "3.12.2010": date(2010, 12, 3)},
            ["31.4.2020", "1.13.2020", "1.1.20", "1-1-2020"],
        ),
        (
            dates.SLASHED_DATE,
            {"1/22/20": date(2020, 1, 22), "12/01/70": date(2070, 12, 1)},
            ["22/1/20", "1/22/2020", "0/1/20", "undated", "١/٢/٢٠"],
        ),
        (dates.YEAR, {"1803": date(1803, 1, 1)}, ["0999", "20200", "2019/20", ""]),
    ],
)
def test_dates_are_parsed_strictly(check, layout, valid, invalid):
    check(partial(dates.parse_date, layout=layout), {**valid, **dict.fromkeys(invalid)})


def test_timestamps_are_truncated_without_timezone_conversion(check):
    in_dst_gap = datetime(2021, 3, 28, 2, 30, 5)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59)
    timestamps = [in_dst_gap, before_epoch]
    cases = {ts.replace(microsecond=750_000): ts for ts in timestamps}
    check(dates.truncate_to_second, cases, "timestamp_ntz")


def test_weeks_start_on_monday(check):
    cases = {date(2021, 1, 3): date(2020, 12, 28), date(2021, 1, 4): date(2021, 1, 4)}
    check(dates.week_start, cases, "date")


def test_numbers_are_parsed_strictly(check):
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "+1", "1e3", "1.", ".5", "NaN", "１"]
    )
    length_limit_cases = {"9" * 18: 10**18 - 1, "1" * 19: None}
    check(
        numbers.parse_count,
        {**invalid_cases, **length_limit_cases, "007": 7, "-1": None},
    )
    check(numbers.parse_integer, {**invalid_cases, "-1": -1, "1.5": None})
    check(numbers.parse_decimal, {**invalid_cases, "-1.25": -1.25, "12": 12.0})


def test_whole_and_finite_numbers(check):
    non_finite_cases = dict.fromkeys([math.nan, math.inf, -math.inf])
    check(
        numbers.whole_number,
        {**non_finite_cases, -4.0: -4, 4.5: None, 1e30: None},
        "double",
    )
    check(numbers.finite, {**non_finite_cases, -4.5: -4.5}, "double")


def test_per_capita_rate_requires_nonzero_population(check):
    rate = partial(numbers.per_capita, F.lit(50), scale=100_000)
    check(rate, {200_000: 25.0, 0: None}, "bigint")


def test_windows_1252_decoding_matches_python(check):
    defined_chars = bytes(range(256)).decode("cp1252", errors="ignore")
    decode = partial(text.decode_text, encoding=text.WINDOWS_1252)
    check(
        decode,
        {defined_chars.encode("cp1252"): defined_chars, b"\x81": "\x81"},
        "binary",
    )


def test_utf8_decoding_strips_bom_and_replaces_truncated_sequences(check):
    with_bom = "ä".encode("utf-8-sig")
    truncated = "aä".encode()[:-1]
    cases = {with_bom: "ä", truncated: "a\N{REPLACEMENT CHARACTER}", b"": ""}
    check(partial(text.decode_text, encoding=text.UTF_8), cases, "binary")


def test_only_ascii_letters_are_uppercased(check):
    check(text.ascii_upper, {"se": "SE", "ß": "ß", "ıt": "ıT"})
