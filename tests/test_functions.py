"""Tests of row-level functions against explicit cases and Python reference results. Malformed inputs are synthetic."""

import json
import math
from datetime import datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from marketbook.functions import casts, ladders, questions, tags, times
from marketbook.functions.json_text import parse_json
from marketbook.operators.typed import cast_ladders
from marketbook.session import with_settings

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)

PRICE_TEXTS = st.sampled_from(["0.5", "0.50", "0.7", "0.9", "0", "-0.0", "x", "nan"])


def batches_of(strategy):
    return st.lists(strategy, min_size=30, max_size=60)


def evaluate(expression: str, values, kind: str = "string") -> list:
    df = SparkSession.active().createDataFrame(
        [(value,) for value in values], f"x {kind}"
    )
    return [row[0] for row in df.selectExpr(expression).collect()]


def assert_cases(expression: str, cases: dict, kind: str = "string") -> None:
    assert dict(zip(cases, evaluate(expression, cases, kind))) == cases


def test_null_placeholders_require_exact_match():
    assert_cases(
        casts.present("x"),
        {"": None, "nan": None, "N/A": None, None: None, "NaN": "NaN", " ": " "},
    )


def test_boolean_cast():
    assert_cases(
        casts.to_boolean("x"),
        {
            "TRUE": True,
            "y": True,
            "1": True,
            "No": False,
            "f": False,
            " true": None,
            "2": None,
        },
    )


def test_int_cast():
    cases = {
        "5.00": 5,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.5": None,
        "1e2": None,
        "5\n": None,
        "٥": None,
    }
    assert_cases(casts.to_int("x"), cases)


def test_epoch_casts():
    assert_cases(
        casts.to_epoch_seconds("x"),
        {"17.0": 17, "17.5": None, "-17": None, "9" * 19: None, "nan": None},
    )
    rounding_cases = {
        "1750248.0": 1750248,
        "1.7": 2,
        "2.5": 2,
        "3.5": 4,
        "-5": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert_cases(casts.to_rounded_epoch("x"), rounding_cases)


def test_finite_number_cast():
    valid_cases = {"0": 0.0, "4.2e-05": 0.000042, "-.5": -0.5, "5.": 5.0, "+1E2": 100.0}
    invalid_cases = dict.fromkeys(
        ("nan", "inf", "Infinity", "1e400", "9" * 400, "1d", "0x1p3", "", "1,000", None)
    )
    assert_cases(casts.to_finite("x"), valid_cases | invalid_cases)


@few_examples
@given(
    batches_of(st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False))
)
def test_plain_decimals_round_trip_and_match_python_shortest_length(numbers):
    numbers = [*numbers, 1.0, 0.125, 0.00004, 2e23, 1e7, 0.1 + 0.2]
    for number, text in zip(
        numbers, evaluate(casts.format_plain_decimal("x"), numbers, "double")
    ):
        shortest = f"{Decimal(repr(number)):f}"
        assert float(text) == number
        assert len(text) == len(shortest if "." in shortest else f"{shortest}.0")


def test_fixed_decimals_round_like_printf():
    prices = [step / 10000 for step in range(-30, 3000)]
    numbers = [*prices, *((1 - step / 20000) * 100 for step in range(3000)), 12345.678]
    for places in (2, 3):
        assert evaluate(casts.format_fixed_decimal("x", places), numbers, "double") == [
            f"{x:.{places}f}" for x in numbers
        ]


def test_strict_iso_timestamp_parsing():
    invalid_inputs = (
        "2025-07-01T00:00:00.000Z",
        "2025-07-01",
        "2025-07-01T00:00:00+00:00",
        "2025-09-31T00:00:00Z",
        "2025-07-01T24:00:00Z",
    )
    assert_cases(
        times.parse_strict_iso_seconds("x"),
        {"2025-06-15T12:00:00Z": 1749988800, **dict.fromkeys(invalid_inputs)},
    )


def test_iso_timestamp_parsing_defaults_to_utc():
    inputs = (
        "2025-06-15",
        "2025-06-15T12",
        "2025-06-15 12:30",
        "2025-06-15T12:30Z",
        "2025-06-15T12:30:01.999-0330",
    )
    datetimes = {text: datetime.fromisoformat(text) for text in inputs}
    expected_seconds = {
        text: int(dt.replace(tzinfo=dt.tzinfo or timezone.utc).timestamp())
        for text, dt in datetimes.items()
    }
    assert_cases(
        times.parse_iso_seconds("x"),
        expected_seconds | dict.fromkeys(("pending", "now", "2025", "2025-02-30", "")),
    )


def test_milliseconds_round_half_to_even():
    millis = (0, 499, 500, 1500, 2500, 2501, 2**63 - 1)
    assert_cases(
        times.millis_to_seconds("x"),
        {value: round(Fraction(value, 1000)) for value in millis},
        "bigint",
    )


def test_labels_and_dates_use_utc_and_out_of_range_timestamps_are_null():
    label_expr = times.format_utc_timestamp(times.to_timestamp("x"))
    assert_cases(
        label_expr,
        {1749945600: "2025-06-15 00:00:00 UTC", 1749945600000: None, 2**63 - 1: None},
        "bigint",
    )
    assert_cases(
        f"string({times.epoch_date('x')})",
        {1749945599: "2025-06-14", 1749945600: "2025-06-15"},
        "bigint",
    )


def test_parse_json_returns_null_instead_of_partial_results():
    invalid_inputs = (
        "[1, 2",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1,]",
        "{}",
        "1",
        "null",
        "",
        None,
    )
    assert_cases(
        parse_json("x", "array<int>"),
        {" [1, null] ": [1, None], "[]": [], **dict.fromkeys(invalid_inputs)},
    )


def test_parse_json_rejects_unmatched_closing_bracket():
    assert_cases(parse_json("x", "map<string, string>"), {'{"0.5":1},null] junk': None})
    assert_cases(
        parse_json("x", "array<struct<token_id string>>"),
        {'[{"token_id":"a"}],null] junk': None},
    )


def test_parse_json_rejects_document_with_nested_syntax_error():
    invalid_inputs = (
        '{"a": [{"b": 1}x], "c": 2}',
        '{"a": [{"b": 1], "c": 2}',
        '{"a": [{"b": 1}, ull], "c": 2}',
    )
    parse_expr = parse_json("x", "struct<a array<struct<b int>>, c int>")
    assert_cases(
        f"{parse_expr} IS NULL",
        {
            '{"a": [{"b": "wrong type"}], "c": 2}': False,
            **dict.fromkeys(invalid_inputs, True),
        },
    )


def test_parse_tags_accepts_brace_and_bracket_formats():
    cases = {
        '{"a","b, c","a"}': ["a", "b, c", "a"],
        """['a', "Women's", ' 文化 ']""": ["a", "Women's", " 文化 "],
        "{}": [],
        "[]": [],
        **dict.fromkeys(
            ("['a'", "['a' 'b']", "[a]", "a; b", "N/A", "", "[__import__('os')]")
        ),
    }
    assert_cases(tags.parse_tags("x"), cases)


@few_examples
@given(batches_of(st.lists(st.text("ab \"'\\,{}[]\né", max_size=5), max_size=4)))
def test_tag_serialization_round_trips(tag_lists):
    assert (
        evaluate(
            tags.parse_tags("x"),
            evaluate(tags.format_tags("x"), tag_lists, "array<string>"),
        )
        == tag_lists
    )


def expected_ladder(levels) -> dict:
    def parse_finite(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    pairs = ((parse_finite(price), parse_finite(size)) for price, size in levels)
    return {price: size for price, size in pairs if None not in (price, size)}


@pytest.mark.parametrize("ansi", ["true", "false"])
@few_examples
@given(batches_of(st.lists(st.tuples(PRICE_TEXTS, st.integers(0, 9)), max_size=4)))
def test_cast_ladders_drops_invalid_levels_and_keeps_last_size_per_price(
    spark, ansi, sides
):
    json_strings = [
        "{" + ", ".join(f'"{price}": {size}' for price, size in levels) + "}"
        for levels in sides
    ]
    df = with_settings(spark, {"spark.sql.ansi.enabled": ansi}).createDataFrame(
        zip(json_strings), "orderbook string"
    )
    assert [row.orderbook for row in cast_ladders(df).collect()] == [
        expected_ladder(levels) for levels in sides
    ]


def test_cast_ladders_parses_large_ladder_and_rejects_truncated_json(spark):
    ladder = {level / 50000: float(level) for level in range(10, 50000)}
    df = spark.createDataFrame(
        [(json.dumps(ladder),), (json.dumps(ladder)[:-1],)], "orderbook string"
    )
    assert [row.orderbook for row in cast_ladders(df).collect()] == [ladder, None]


def test_build_ladder_drops_invalid_levels_and_keeps_last_size_per_price():
    levels = [
        ("0.5", "1"),
        ("0.7", "3"),
        ("0.50", "2"),
        ("0.7", "n/a"),
        (None, "1"),
        None,
    ]
    (ladder,) = evaluate(
        ladders.build_ladder("x"), [levels], "array<struct<price string, size string>>"
    )
    assert ladder == {0.5: 2.0, 0.7: 3.0}


def test_price_target_extraction():
    cases = {
        "Will Bitcoin reach $110K in June?": 110000,
        "Will Bitcoin dip to $90,000 in June?": 90000,
        "Will Bitcoin reach $ 120K?": 120000,
        "Will the price of Bitcoin be less than $101k on June 20?": 100999,
        "Will the price of Bitcoin be greater than $109,000 on June 20?": 109001,
        "Will the price of Bitcoin be between $101K and $103K on June 20?": 102000,
        "Will it be between $1 and $2?": 1,
        "Will the price of Bitcoin be between $101.5K and $103K on June 20?": -1,
        "Will Bitcoin reach $112.5K?": 112,
        "Will Bitcoin reach $150k?": 150,
        "Will Bitcoin reach $1M?": 1,
        "Will Bitcoin hold $95K or reach $120K?": 95000,
        "Will it be less than $x or be greater than $5?": 6,
        "Will Bitcoin hit $120K?": -1,
        "Will Bitcoin reach $, or be less than $5?": -1,
        f"Will it be greater than ${2**63 - 1}?": -1,
        f"Will it be between ${2**63 - 1} and ${2**63 - 3}?": 2**63 - 2,
        "Bitcoin Up or Down on June 20?": 0,
        "Will they purchase Bitcoin and reach $5K?": 0,
        None: -1,
    }
    assert_cases(questions.price_target("x", "'Bitcoin'"), cases)


def test_price_question_detection():
    cases = {
        "WILL BITCOIN rise?": True,
        "Bitcoin may fall": True,
        "Fresh bitcoin record in June?": True,
        "Will the price of Bitcoin be": False,
        "Bitcoin Up or Down - 3 PM ET": False,
        "Rain in June?": False,
    }
    assert_cases(questions.is_price_question("x", "'Bitcoin'"), cases)


def test_horizon_classification_uses_whole_days():
    horizon_expr = questions.classify_horizon(
        "'Will it?'",
        "'Bitcoin'",
        "timestamp_seconds(x * 86400)",
        "timestamp_seconds(0)",
    )
    short = "Short-term"
    medium = "Medium-term"
    long = "Long-term"
    assert_cases(
        horizon_expr,
        {-0.5: short, 6.99: short, 7.0: medium, 30.99: medium, 31.0: long, None: long},
        "double",
    )


def test_sentiment_classification_thresholds():
    cases = {
        14: "Strongly Bearish",
        15: "Bearish",
        54: "Neutral",
        55: "Slightly Bullish",
        100: "Strongly Bullish",
    }
    assert_cases(
        questions.classify_sentiment("x"),
        cases | {101: "Invalid", -1: "Invalid", None: None},
        "int",
    )
