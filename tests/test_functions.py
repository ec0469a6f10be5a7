"""Tests for column expressions, using Python's datetime and arithmetic as the reference."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, struct

from tests.builders import make_df
from topupwatch.functions import numbers, predicates, times


def evaluate(spark, expression, values, schema="x string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return (
        make_df(spark, rows, schema)
        .select(expression.alias("y"))
        .toArrow()["y"]
        .to_pylist()
    )


def is_real_date(year, month, day):
    try:
        return bool(datetime(year, month, day))
    except ValueError:
        return False


def test_time_validation_follows_gregorian_calendar(spark):
    dates = [(year, 2, 29) for year in range(10_000)]
    dates += [
        (year, month, day)
        for year in (0, 1, 2023, 9999)
        for month in range(14)
        for day in range(33)
    ]
    timestamps = [
        f"{year:04d}{month:02d}{day:02d}235959999" for year, month, day in dates
    ]
    assert evaluate(spark, times.is_valid_time("x"), timestamps) == [
        is_real_date(*date) for date in dates
    ]


def test_time_validation_requires_exactly_17_ascii_digits(spark):
    valid = "20240301120000000"
    invalid = [valid[:-1], valid + "0", valid + "\n", " " + valid, "２" + valid[1:], ""]
    invalid += ["20240301240000000", "20240301126000000", "20240301120060000"]
    assert evaluate(spark, times.is_valid_time("x"), [valid, *invalid]) == [True] + [
        False
    ] * len(invalid)
    assert evaluate(
        spark, times.starts_with_valid_time("x"), [valid, valid + "x\n", "R" + valid]
    ) == [True, True, False]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.datetimes(), min_size=100, max_size=100))
def test_timestamp_conversions_match_python(spark, instants):
    instants = [*instants, datetime.min, datetime.max, datetime(2024, 3, 10, 2, 30)]
    rows = [
        (times.format_instant(instant), times.instant_ms(instant), instant)
        for instant in instants
    ]
    conversions = struct(
        times.clock_ms("text").alias("parsed"),
        times.format_time("ms").alias("formatted"),
        times.timestamp_ms("instant").alias("cut"),
        times.to_timestamp("ms").alias("restored"),
    )
    assert evaluate(
        spark, conversions, rows, "text string, ms bigint, instant timestamp_ntz"
    ) == [
        {
            "parsed": ms,
            "formatted": text,
            "cut": ms,
            "restored": datetime.min + timedelta(milliseconds=ms),
        }
        for text, ms, _ in rows
    ]


def test_parsing_invalid_timestamps_does_not_raise(spark):
    invalid = [
        "",
        "n/a",
        "9" * 17,
        "0" * 17,
        str(2**63 - 1),
        str(-(2**63)),
        "9" * 30,
        None,
    ]
    assert len(evaluate(spark, times.clock_ms("x"), invalid)) == len(invalid)


def test_time_keys(spark):
    keys = array(
        times.day_key("x"),
        times.hour_key("x"),
        times.minute_key("x"),
        times.minute_of_day("x"),
    )
    assert evaluate(spark, keys, ["201704120305599000001"]) == [
        ["20170412", "2017041203", "201704120305", "0305"]
    ]


def test_elapsed_raw_and_elapsed_ms_differ_across_minute_boundary(spark):
    durations = array(
        times.elapsed_raw("id", "notify"), times.elapsed_ms("id", "notify")
    )
    rows = [
        ("201704120300599000001", "20170412030100100"),
        ("20240310015959000", "20240310030000000"),
    ]
    assert evaluate(spark, durations, rows, "id string, notify string") == [
        [40_200, 200],
        [14_041_000, 3_601_000],
    ]


def test_parse_fee_accepts_only_finite_decimals(spark):
    valid = {
        "1000": 1000.0,
        " 12.5 ": 12.5,
        "-3": -3.0,
        "+.5": 0.5,
        "1e3": 1000.0,
        "1E-2": 0.01,
        "007": 7.0,
    }
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        "0x10",
        "1,000",
        "¥5",
        "５",
        "\t5",
        "5\n",
        "e3",
        ".",
        None,
    ]
    assert evaluate(spark, numbers.parse_fee("x"), [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_parse_int_accepts_only_32_bit_integers(spark):
    values = ["3", "-4", "2147483647", "2147483648", "1.0", "1e2", " 1", ""]
    assert evaluate(spark, numbers.parse_int("x"), values) == [
        3,
        -4,
        2**31 - 1,
        None,
        None,
        None,
        None,
        None,
    ]


def test_format_rate_rounds_float32_quotient_half_even(spark):
    def compute_expected_rate(count, total):
        quotient = Decimal(float(np.float32(count) / np.float32(total)))
        return str(quotient.quantize(Decimal("0.1"), ROUND_HALF_EVEN))

    pairs = [(count, total) for total in range(1, 121) for count in range(total + 1)]
    pairs += [
        (numerator * 10**9 + delta, 20 * 10**9)
        for numerator in range(1, 20, 2)
        for delta in (-600, -1, 0, 1, 600)
    ]
    rates = evaluate(spark, numbers.format_rate("a", "b"), pairs, "a bigint, b bigint")
    assert rates == [compute_expected_rate(*pair) for pair in pairs]
    assert [rates[pairs.index(pair)] for pair in [(1, 4), (9, 20), (19, 20)]] == [
        "0.2",
        "0.4",
        "0.9",
    ]


def test_service_name_matching_is_case_insensitive_for_ascii_only(spark):
    names = [
        "sendRechargeReq",
        "SENDRECHARGEREQ",
        "ſendRechargeReq",
        "sendRechargeReq ",
        "sendRechargeRe\n",
    ]
    matches = array(
        predicates.is_service(predicates.REQUEST_SERVICE),
        predicates.is_service(predicates.REQUEST_SERVICE, exact=True),
    )
    assert (
        evaluate(spark, matches, names, "serviceName string")
        == [[True, True], [True, False]] + [[False, False]] * 3
    )
