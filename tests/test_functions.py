import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, hour

from lumbung.functions import numeric, temporal


def values(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_percent_rounds_half_away_from_zero(frame):
    df = frame(
        "a long, b long", [(1, 32), (-1, 32), (1, -32), (1, 0), (None, 1), (2**62, 1)]
    )
    expected = [
        Decimal("3.13"),
        Decimal("-3.13"),
        Decimal("-3.13"),
        None,
        None,
        100 * 2**62,
    ]
    assert values(df, numeric.percent("a", "b")) == expected


def test_rounded_quotient_avoids_double_rounding(frame):
    df = frame(
        "a decimal(38,2), b decimal(38,2)", [(Decimal("4999999.99"), Decimal(10**9))]
    )
    assert values(df, numeric.rounded_quotient("a", "b", 2)) == [0]


def test_rounded_quotient_matches_exact_fractions(frame):
    rng = random.Random(1)
    pairs = [
        (
            rng.randint(-(10**24), 10**24) // 10 ** rng.randrange(24),
            rng.randint(1, 4000),
        )
        for _ in range(500)
    ]
    df = frame(
        "a decimal(38,2), b long", [(Decimal(a).scaleb(-2), b) for a, b in pairs]
    )
    for (a, b), actual in zip(pairs, values(df, numeric.rounded_quotient("a", "b", 2))):
        cents = int(Fraction(abs(a), b) + Fraction(1, 2))
        assert Fraction(actual) * 100 == (cents if a > 0 else -cents)


def test_rounded_quotient_raises_on_too_many_decimal_places():
    with pytest.raises(ValueError, match="places"):
        numeric.rounded_quotient("a", "b", 6)


def test_equal_ratios_return_equal_doubles(frame):
    pairs = [
        (Decimal("0.3"), Decimal("0.1")),
        (Decimal(3), Decimal(1)),
        (Decimal(1), Decimal(0)),
    ]
    df = frame("a decimal(5,1), b decimal(5,1)", pairs)
    assert values(df, numeric.ratio("a", "b", scale=1)) == [3.0, 3.0, None]


def test_to_money_decimal_rounds_doubles_by_string_representation(frame):
    amounts = [
        0.29,
        1.005,
        -2.675,
        0.004,
        1e15,
        1e16,
        float("nan"),
        float("-inf"),
        None,
    ]
    rounded = values(
        frame("x double", [(x,) for x in amounts]), numeric.to_money_decimal("x")
    )
    assert rounded == [
        *map(Decimal, ["0.29", "1.01", "-2.68", "0", "1e15"]),
        *[None] * 4,
    ]


def test_clamp_and_bucketize_preserve_nulls(frame):
    df = frame("x int", [(-5,), (50,), (49,), (120,), (None,)])
    assert values(df, numeric.clamp("x", 0, 100)) == [0, 50, 49, 100, None]
    bucket_col = numeric.bucketize("x", [(50, "mid"), (100, "top")], below="low")
    assert values(df, bucket_col) == ["low", "mid", "low", "top", None]


def test_array_sum_skips_nulls(frame):
    df = frame("xs array<int>", [([1, None, 1],), ([None],), ([],), (None,)])
    assert values(df, numeric.array_sum("xs", "bigint")) == [2, None, None, None]


def test_ascending_sequence_is_empty_when_stop_is_below_start_or_null(frame):
    df = frame("n int", [(2,), (0,), (-3,), (None,)])
    assert values(df, numeric.ascending_sequence(1, col("n"))) == [[1, 2], [], [], []]


def test_trailing_periods(frame):
    times = [
        (2024, 3, 7, 23, 59),
        (2024, 3, 8),
        (2024, 4, 1),
        (2025, 3, 31, 23),
        (2025, 4, 1),
    ]
    df = frame("t timestamp_ntz", [(datetime(*t),) for t in times])
    as_of = date(2025, 3, 8)
    assert values(df, temporal.since_months_before("t", as_of, 12)) == [
        False,
        *[True] * 4,
    ]
    in_calendar_months = temporal.in_last_months("t", as_of, 12)
    assert values(df, in_calendar_months) == [False, False, True, True, False]


def test_weeks_end_on_sunday_and_time_of_day_wraps_at_midnight(frame):
    df = frame(
        "t timestamp_ntz", [(datetime(2024, 1, 7, 22),), (datetime(2024, 1, 8),)]
    )
    assert values(df, temporal.iso_weekday("t")) == [7, 1]
    assert values(df, temporal.weekday_name("t")) == ["MINGGU", "SENIN"]
    assert values(df, temporal.shift_time_of_day(hour("t") * 3600, 7200)) == [0, 7200]


def test_intervals_ignore_daylight_saving(frame):
    df = frame("t timestamp_ntz", [(datetime(2024, 3, 10, 1, 30),)])
    assert values(df, temporal.add_interval("t", hours=1)) == [
        datetime(2024, 3, 10, 2, 30)
    ]
