"""Tests for column expressions. All malformed input strings are synthetic."""

import sys
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from patronage.functions import dates, money, parsing, scoring
from patronage.operators.frames import literal_dataframe


def evaluate(spark, expression, inputs, dtype="string") -> dict:
    """Evaluate ``expression`` with the inputs as column ``x`` and map each input to its result."""
    inputs = list(inputs)
    rows = (
        literal_dataframe(spark, zip(inputs), f"x {dtype}").select(expression).collect()
    )
    return {input_value: result for input_value, (result,) in zip(inputs, rows)}


def test_only_exact_missing_tokens_become_null(spark):
    expected = dict.fromkeys(parsing.MISSING_TOKENS) | {
        x: x for x in (" NA", "na", "NONE", "007")
    }
    assert evaluate(spark, parsing.read_text("x"), expected) == expected


def test_strips_unicode_whitespace_but_keeps_zero_width_space(spark):
    assert set(parsing.WHITESPACE_CHARS) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }
    unchanged = "\N{ZERO WIDTH SPACE}a"
    expected = {
        f"{parsing.WHITESPACE_CHARS}a b{parsing.WHITESPACE_CHARS}": "a b",
        unchanged: unchanged,
    }
    assert evaluate(spark, parsing.strip_whitespace("x"), expected) == expected


def test_parses_valid_timestamps_and_nulls_invalid_ones(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "\t2024-02-29T01:02:03\x0b ": datetime(2024, 2, 29, 1, 2, 3),
        "2024-02-29 01:02:03.25": datetime(2024, 2, 29, 1, 2, 3, 250000),
        "9999-12-31 23:59:59.999999": datetime.max,
        "2023-02-29": None,
        "0000-01-01": None,
        "2024": None,
        "2024-2-9": None,
        "2024-02-29 01:02": None,
        "2024-02-29 24:00:00": None,
        "2024-02-29 23:59:60": None,
        "2024-02-29 01:02:03Z": None,
        "2024-02-29 01:02:03.1234567": None,
        "2024-02-29\N{NO-BREAK SPACE}": None,
        "2024-02-29\x85": None,
        "now": None,
    }
    assert evaluate(spark, parsing.read_time("x"), expected) == expected


def test_parses_valid_amounts_and_nulls_invalid_ones(spark):
    valid_amounts = {
        " 20.5\t": "20.5",
        "+.5": "0.5",
        "-5.": "-5",
        "1.5E+2": "150",
        "0.00005": "0.0001",
        "-5e-5": "-0.0001",
        "1e-999999999": "0",
        "0e999": "0",
        "99999999999999.9999": "99999999999999.9999",
    }
    invalid_amounts = [
        "12,50",
        "$ 9.90",
        "1e14",
        "1e999999999",
        "Infinity",
        "5d",
        ".",
        "-",
        "1 0",
        "e5",
    ]
    expected = {text: Decimal(value) for text, value in valid_amounts.items()}
    expected |= dict.fromkeys(invalid_amounts)
    assert evaluate(spark, parsing.read_amount("x"), expected) == expected


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.decimals(-(10**13), 10**13, places=7), min_size=20),
    st.sampled_from("fe"),
)
def test_any_decimal_is_rounded_half_up(spark, numbers, notation):
    unit = Decimal("0.0001")
    expected = {format(x, notation): x.quantize(unit, ROUND_HALF_UP) for x in numbers}
    assert evaluate(spark, parsing.read_amount("x"), expected) == expected


def test_round_to_cents_rounds_half_to_even(spark):
    pairs = [
        ("1.005", "1.00"),
        ("1.015", "1.02"),
        ("-1.025", "-1.02"),
        ("1.0051", "1.01"),
    ]
    expected = {Decimal(amount): Decimal(cents) for amount, cents in pairs}
    assert (
        evaluate(spark, money.round_to_cents("x"), expected, money.MONEY_TYPE)
        == expected
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_elapsed_days_are_24_hours_in_any_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    elapsed = dates.elapsed_days(
        col("x"), dates.timestamp_literal(datetime(2024, 3, 11, 2, 30))
    )
    # 02:30 on 10 March falls in New York's daylight saving time gap.
    expected = {
        "2024-03-10T02:30:00": 1,
        "2024-03-10T02:30:01": 0,
        "2024-03-09T23:00:00": 1,
    }
    assert evaluate(session, elapsed, expected, "timestamp_ntz") == expected


def test_date_literal_supports_any_year(spark):
    values = (date(24, 1, 31), date.max, None)
    assert (
        tuple(spark.range(1).select(*map(dates.date_literal, values)).first()) == values
    )


def test_value_on_cut_point_falls_in_lower_quartile(spark):
    cut_points = [lit(1), lit(1), lit(3)]
    expected = {0: 1, 1: 1, 2: 3, 3: 3, 4: 4}
    assert (
        evaluate(spark, scoring.quartile(col("x"), cut_points), expected, "int")
        == expected
    )
    expected = {1: 4, 3: 2, 4: 1, None: 1}
    assert (
        evaluate(spark, scoring.recency_score(col("x"), cut_points), expected, "int")
        == expected
    )


def test_all_64_rfm_codes_map_to_segments(spark):
    scores = [col(name) for name in "rfm"]
    scores_df = literal_dataframe(spark, scoring.ALL_SCORES, "r int, f int, m int")
    segments = dict(
        scores_df.select(
            scoring.score_code(*scores), scoring.segment(*scores)
        ).collect()
    )
    assert [Counter(segments.values())[name] for name in scoring.SEGMENTS] == [
        8,
        16,
        8,
        6,
        12,
        14,
    ]
    assert segments["413"] == "New Potential"
    assert segments["214"] == "One-Time Big Purchase"
    assert segments["224"] == "At Risk"
    assert segments["144"] == "Opportunity Segment"
