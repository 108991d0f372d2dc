"""Tests comparing column expressions with exact arithmetic and Python string handling."""

import hashlib
import random
import sys
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tests.builders import NO_BREAK_SPACE, WIDE_SPACE, make_df, session_settings
from tests.compare import rows_of
from trackmart.clock import run_time_column, utc_date
from trackmart.functions.arithmetic import duration_minutes, exact_mean, percent_change
from trackmart.functions.dates import date_parts, month_label
from trackmart.functions.keys import NULL_KEY_PART, foreign_key, surrogate_key
from trackmart.functions.text import (
    FIELD_PADDING,
    normalize_name,
    is_padded,
    strip_padding,
)

BOUNDARY_VALUES = [0, 1, -1, 2, 8, -8, 299, 300, -300, 210300, 2**63 - 1, -(2**63)]


def round_half_away_from_zero(value: Fraction, scale: int) -> Decimal:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(f"{-unscaled if value < 0 else unscaled}e-{scale}")


def test_percent_change_is_exact_across_bigint_range(spark):
    rng = random.Random(1)
    pairs = [(a, b) for a in BOUNDARY_VALUES for b in BOUNDARY_VALUES]
    pairs += [
        (rng.randrange(-999, 999), rng.choice([8, -16, 160, 4000])) for _ in range(300)
    ]
    # Just below a rounding tie: an intermediate scale of 15 would incorrectly round it up.
    pairs.append((2 * 10**18 + 10**14 - 1, 2 * 10**18))
    result = make_df(spark, pairs, "a long, b long").select(
        "*", percent_change(F.col("a"), F.col("b"))
    )
    for a, b, pct_change in result.collect():
        assert pct_change == (
            round_half_away_from_zero(Fraction(100 * (a - b), b), 2) if b else None
        )


def test_duration_minutes_rounds_half_away_from_zero(spark):
    values = [(ms,) for ms in [*BOUNDARY_VALUES, *range(-1300, 1300, 50)]]
    for ms, minutes in (
        make_df(spark, values, "ms long")
        .select("ms", duration_minutes(F.col("ms")))
        .collect()
    ):
        assert minutes == round_half_away_from_zero(Fraction(ms, 60000), 2)


def test_exact_mean_avoids_double_rounding(spark):
    df = spark.range(20_001).selectExpr(
        "CAST(IF(id < 10000, 0.001, 0) AS DECIMAL(5,3)) AS x"
    )
    assert df.agg(exact_mean("x", DecimalType(5, 3))).first()[0] == Decimal("0.000")


@pytest.mark.parametrize(
    "column, values",
    [
        ("decimal(7,4)", [Decimal("0.0005"), Decimal("0.0004")]),
        ("decimal(7,4)", [Decimal("-0.9999"), Decimal("0.0004"), Decimal("-0.5020")]),
        ("long", [2**63 - 1, 2**63 - 1, 2**63 - 2]),
        ("long", [5 * 10**9, -7, 0, 1, 1, 1, 1]),
    ],
)
def test_exact_mean_matches_rounded_fraction_at_each_scale(spark, column, values):
    df = make_df(spark, [(value,) for value in [*values, None]], f"x {column}")
    scales = (0, 3, 9)
    means = df.agg(*(exact_mean("x", DecimalType(20 + n, n)) for n in scales)).first()
    assert list(means) == [
        round_half_away_from_zero(Fraction(sum(values)) / len(values), n)
        for n in scales
    ]


def test_exact_mean_rounds_half_away_from_zero_and_is_null_on_overflow(spark):
    groups = {
        "half up": [1] + [0] * 7,
        "half down": [-1] + [0] * 7,
        "just fits": [1000] * 165 + [999],
        "too large": [1000] * 199 + [999],
        "no values": [None],
    }
    rows = [(name, x) for name, values in groups.items() for x in values]
    grouped = make_df(spark, rows, "name string, x smallint").groupBy("name")
    assert dict(grouped.agg(exact_mean("x", DecimalType(5, 2))).collect()) == {
        "half up": Decimal("0.13"),
        "half down": Decimal("-0.13"),
        "just fits": Decimal("999.99"),
        "too large": None,
        "no values": None,
    }


def test_field_padding_matches_python_whitespace():
    assert set(FIELD_PADDING) == {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    }


@pytest.mark.parametrize(
    ("text", "bare", "folded_text", "padded"),
    [
        (
            f"\tZoË{NO_BREAK_SPACE} Ø{WIDE_SPACE}",
            f"ZoË{NO_BREAK_SPACE} Ø",
            "zoë ø",
            True,
        ),
        ("\x1fA", "A", "\x1fa", False),
        (" \n", "", "", True),
        (None, "", None, None),
    ],
)
def test_whitespace_handling(spark, text, bare, folded_text, padded):
    result = make_df(spark, [(text,)], "t string").select(
        strip_padding("t"), normalize_name("t"), is_padded("t")
    )
    assert tuple(result.first()) == (bare, folded_text, padded)


def test_keys_hash_input_columns_and_only_foreign_keys_are_nullable(spark):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    df = make_df(spark, [("é", "b"), ("x", None)], "a string, b string")
    keys = df.select(surrogate_key("a", "b"), foreign_key("a", "b")).collect()
    assert keys == [(md5("é-b"), md5("é-b")), (md5(f"x-{NULL_KEY_PART}"), None)]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_date_functions_ignore_session_time_zone(spark, zone):
    day = date(2024, 12, 31)
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 999, timezone.utc)
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = make_df(spark, [(day, pre_epoch_time)], "day date, instant timestamp")
        result = df.select(
            run_time_column("day"),
            utc_date("instant"),
            *date_parts("day"),
            month_label("day"),
        )
        run_time = datetime(2024, 12, 31, 2, tzinfo=timezone.utc)
        assert rows_of(result) == [
            (run_time, pre_epoch_time.date(), date(2024, 12, 1), 2024, "2024-12")
        ]
