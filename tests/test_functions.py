"""Tests for column expressions against hand-computed values and exact Python arithmetic."""

import math
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from blotter.functions import geometry, parsing, ratios, times
from blotter.functions.text import to_lossless_string, quoted, sql_string
from tests.support import at, make_df_from_tuples

EPOCH = datetime(1970, 1, 1)

fast_settings = settings(max_examples=5, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that evaluates a column function on each input row."""

    def evaluate(function, inputs, schema: str) -> list:
        df = make_df_from_tuples(
            spark,
            schema,
            *(row if isinstance(row, tuple) else (row,) for row in inputs),
        )
        return (
            df.select(function(*map(col, df.columns))).toArrow().column(0).to_pylist()
        )

    return evaluate


def test_valid_timestamps_preserve_wall_clock_time(apply):
    valid = {
        "2024-03-10T02:30:00.000": at("2024-03-10 02:30"),
        "  2024-11-03 01:30:00 ": at("2024-11-03 01:30"),
        "2024-02-29": at("2024-02-29"),
        "1969-12-31T23:59:59.999999": at("1969-12-31 23:59:59.999999"),
        "1500-01-01T00:00:00.5": at("1500-01-01 00:00:00.500"),
    }
    assert apply(parsing.lenient_time, valid, "text string") == list(valid.values())


def test_invalid_timestamps_parse_to_null(apply):
    invalid = [
        None,
        "",
        "now",
        "2024",
        "2024-3-1",
        "2023-02-29",
        "03/01/2024",
        "2024-03-01T",
    ]
    time_parts = [
        "10:00",
        "24:00:00",
        "10:00:60",
        "10:00:00Z",
        "10:00:00.1234567",
        "10:00:00\n",
    ]
    invalid += [f"2024-03-01T{time_part}" for time_part in time_parts]
    assert apply(parsing.lenient_time, invalid, "text string") == [None] * len(invalid)


def test_only_finite_decimal_numbers_are_parsed(apply):
    valid = {"41.88": 41.88, " -1.5e2 ": -150.0, "+.5": 0.5, "7.": 7.0, "400": 400.0}
    invalid = [
        None,
        "",
        ".",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "41,88",
        "1d",
        "0x1p3",
        "٣",
    ]
    parsed = apply(parsing.lenient_number, [*valid, *invalid], "text string")
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_boolean_parsing_ignores_case_but_not_whitespace(apply):
    cases = {
        "True": True,
        "FALSE": False,
        " true": None,
        "yes": None,
        "1": None,
        "": None,
    }
    assert apply(parsing.lenient_flag, cases, "text string") == list(cases.values())


def test_percentages_round_half_away_from_zero(apply):
    cases = {(1, 32): 3.13, (-1, 32): -3.13, (201, 20_000): 1.01, (23, 160): 14.38}
    cases |= {(0, 5): 0.0, (1, 0): None, (1, None): None, (None, 1): None}
    assert apply(ratios.percent, cases, "part long, whole long") == list(cases.values())


@fast_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**11), 10**11), st.integers(1, 10**15)), min_size=50
    )
)
def test_percentages_match_exact_fractions(apply, pairs):
    def reference_percent(numerator: int, denominator: int) -> float:
        hundredths = math.floor(
            Fraction(abs(numerator) * 10_000, denominator) + Fraction(1, 2)
        )
        return math.copysign(hundredths, numerator) / 100

    assert apply(ratios.percent, pairs, "part long, whole long") == [
        reference_percent(*p) for p in pairs
    ]


@fast_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=50))
def test_nanoseconds_are_rounded_down(apply, epoch_nanos):
    epoch_nanos = [-1, 0, 999, -(2**63), 2**63 - 1, *epoch_nanos]
    expected = [EPOCH + timedelta(microseconds=nanos // 1000) for nanos in epoch_nanos]
    assert apply(times.from_epoch_nanos, epoch_nanos, "nanos long") == expected


@fast_settings
@given(st.lists(st.datetimes(), min_size=50))
def test_epoch_micros_uses_wall_clock_time(apply, timestamps):
    timestamps = [at("2024-03-10 02:30"), at("2024-11-03 01:30"), *timestamps]
    expected = [
        (timestamp - EPOCH) // timedelta(microseconds=1) for timestamp in timestamps
    ]
    assert apply(times.epoch_micros, timestamps, "moment timestamp_ntz") == expected


def test_cursor_truncates_to_seconds_even_during_dst_transition(apply):
    timestamps = [at("2024-03-10 02:30:00.750"), at("2024-01-01"), None]
    expected = ["2024-03-10T02:30:00.000", "2024-01-01T00:00:00.000", None]
    assert apply(times.cursor_text, timestamps, "moment timestamp_ntz") == expected


def test_weeks_start_on_sunday_and_month_numbers_are_relative_to_epoch(apply):
    dates = [date(2024, 1, 7), date(2024, 1, 13), date(1969, 12, 31)]
    assert apply(times.weekday, dates, "day date") == [0, 6, 3]
    assert apply(times.month_number, dates, "day date") == [648, 648, -1]
    assert apply(times.month_start, [648, -1], "n int") == [
        date(2024, 1, 1),
        date(1969, 12, 1),
    ]


@pytest.mark.parametrize("day", [date(1, 1, 1), date(1582, 10, 10), None])
def test_day_literal_supports_pre_gregorian_dates_and_null(apply, day):
    assert apply(lambda _: times.day_literal(day), [0], "n int") == [day]


def test_validates_coordinates(apply):
    cases = {
        (0.0, 1.0): True,
        (90.0, -180.0): True,
        (0.0, 0.0): False,
        (90.1, 0.0): False,
    }
    cases |= {(math.nan, 1.0): False, (None, 1.0): None}
    actual = apply(
        lambda *_: geometry.has_valid_coordinates(),
        cases,
        "latitude double, longitude double",
    )
    assert actual == list(cases.values())


def test_nearest_centre_breaks_ties_by_lowest_index(apply):
    nearest_index = geometry.nearest_centre([(0.0, 2.0), (0.0, 0.0), (0.0, 0.0)]).number
    points = [(0.0, 1.0), (5.0, 0.9), (-1.0, 3.0)]
    assert apply(
        lambda *_: nearest_index, points, "latitude double, longitude double"
    ) == [0, 1, 0]


def test_lossless_strings_match_only_for_equal_values(apply):
    strings = apply(
        lambda x: to_lossless_string(x, DoubleType()),
        [0.0, -0.0, 0.3, 0.1 + 0.2],
        "x double",
    )
    assert strings[0] == strings[1] and strings[2] != strings[3]


def test_quoted_identifiers_and_string_literals_round_trip_through_sql(spark):
    text = "it's a `name`.with \\ all"
    assert spark.sql(
        f"SELECT {sql_string(text)} AS {quoted(text)}"
    ).first().asDict() == {text: text}
