"""Tests for the field validation rules. The invalid values are synthetic."""

import itertools
import math
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NO_BREAK_SPACE,
    RUN_DATE,
    RUN_TIME,
    WIDE_SPACE,
    make_df,
    make_landing_df,
    make_landing_row,
)
from tests.compare import rows_of
from trackmart.functions.dates import parse_date
from trackmart.functions.numbers import parse_number
from trackmart.validation.routing import (
    collect_errors,
    loadable_tracks,
    split_valid_rejected,
)
from trackmart.validation.rules import NUMBER_RULES, TRACK_RULES

REJECTED_CASES = [
    ("track_id", "", "is null or empty"),
    ("track_name", None, "is null or empty"),
    ("artist_name", f"\t{NO_BREAK_SPACE}\x1c", "is null or empty"),
    ("release_date", "2099-12-31", "is in the future: 2099-12-31"),
    ("release_date", " 16/5/2026 ", "is in the future: 16/5/2026"),
    ("release_date", "31/12/1899", "unrealistic: 31/12/1899"),
    ("release_date", "2023-02-30", "unrecognized format: 2023-02-30"),
    ("release_date", "12-25-2020", "unrecognized format: 12-25-2020"),
    ("release_date", "2020-06-01 00:00:00", "unrecognized format: 2020-06-01 00:00:00"),
    ("release_date", None, "unrecognized format: "),
    ("duration_ms", "0", "must be > 0: 0.0"),
    ("duration_ms", "-0", "must be > 0: -0.0"),
    ("duration_ms", "210000.0", "does not fit bigint"),
    ("duration_ms", "2e5", "does not fit bigint"),
    ("popularity", "150", "out of range (0-100): 150.0"),
    ("popularity", "57.", "does not fit smallint"),
    ("danceability", "1.500", "out of range (0-1): 1.5"),
    ("energy", "-0.1", "out of range (0-1): -0.1"),
    ("instrumentalness", "2", "out of range (0-1): 2.0"),
    ("loudness", "5.00", "out of range (-60 to 0 dBFS): 5.0"),
    ("loudness", "-60.001", "out of range (-60 to 0 dBFS): -60.001"),
    ("tempo", "0", "must be > 0: 0.0"),
    ("tempo", "1e-400", "must be > 0: 0.0"),
    ("tempo", "nan", "is not numeric"),
    ("tempo", "1e999", "is not numeric"),
    ("tempo", "99999.995", "does not fit decimal(7,2)"),
    ("tempo", "1e300", "does not fit decimal(7,2)"),
    ("key", "12", "must be 0-11: 12.0"),
    ("key", "11.9", "does not fit smallint"),
    ("key", "-0.5", "does not fit smallint"),
    ("key", "5\x00", "is not numeric"),
    ("mode", "2", "must be 0 or 1: 2.0"),
    ("stream_count", "-100", "must be >= 0: -100.0"),
    ("stream_count", "-15000000", "must be >= 0: -15000000.0"),
    ("stream_count", "-25e19", "must be >= 0: -2.5e+20"),
    ("energy", "-0.0001", "out of range (0-1): -0.0001"),
    ("energy", "-0.00001", "out of range (0-1): -1e-05"),
    ("stream_count", str(2**63), "does not fit bigint"),
    ("explicit", "yes", "must be 0 or 1: yes"),
    ("explicit", " TRUE", "must be 0 or 1: TRUE"),
    *(
        (rule.field, text, "is not numeric")
        for rule in NUMBER_RULES
        for text in (None, "abc", "1d")
    ),
]

ACCEPTED_CASES = [
    ("release_date", "03/04/2020", date(2020, 4, 3)),
    ("release_date", "12/25/2020", date(2020, 12, 25)),
    ("release_date", "25-12-2020", date(2020, 12, 25)),
    ("release_date", "2020/12/25", date(2020, 12, 25)),
    ("release_date", f"{WIDE_SPACE}2023-1-5\n", date(2023, 1, 5)),
    ("release_date", "1900-01-01", date(1900, 1, 1)),
    ("release_date", str(RUN_DATE), RUN_DATE),
    ("duration_ms", f"{NO_BREAK_SPACE}+007", 7),
    ("popularity", "100", 100),
    ("popularity", "0" * 30 + "5", 5),
    ("danceability", "0.7505", Decimal("0.751")),
    ("danceability", "6.125e-1", Decimal("0.613")),
    ("danceability", "0.6124" + "9" * 60, Decimal("0.612")),
    ("danceability", "1.00000000000000000001", Decimal("1")),
    ("energy", ".5", Decimal("0.5")),
    ("energy", "1.", Decimal("1")),
    ("energy", "0e50", Decimal("0")),
    ("energy", "1e-9999", Decimal("0")),
    ("energy", "1e-999999999", Decimal("0")),
    ("loudness", "-7.125", Decimal("-7.13")),
    ("loudness", "-60", Decimal("-60")),
    ("tempo", "0.001", Decimal("0")),
    ("tempo", "99999.994", Decimal("99999.99")),
    ("stream_count", "-0", 0),
    ("stream_count", str(2**63 - 1), 2**63 - 1),
    ("explicit", "\ttrue", True),
    ("explicit", "0", False),
    ("album_name", "", None),
    ("album_name", " ", " "),
    ("label", "NULL", "NULL"),
    ("track_name", " padded ", " padded "),
]


def make_cases_df(spark, cases):
    """Build one landing row per case, with the case index in the unvalidated `country` column."""
    rows = (
        make_landing_row(**{field: text}, country=str(n))
        for n, (field, text, _) in enumerate(cases)
    )
    return make_landing_df(spark, rows)


@pytest.fixture(scope="module")
def judged(spark):
    return {
        int(row.country): row
        for row in collect_errors(make_cases_df(spark, REJECTED_CASES)).collect()
    }


@pytest.fixture(scope="module")
def loaded(spark):
    return {
        int(row.country): row
        for row in loadable_tracks(make_cases_df(spark, ACCEPTED_CASES)).collect()
    }


@pytest.mark.parametrize("case", REJECTED_CASES, ids=ascii)
def test_invalid_field_is_rejected_with_expected_message(judged, case):
    field, _, expected_message = case
    assert (
        judged[REJECTED_CASES.index(case)].error_reason == f"{field} {expected_message}"
    )


@pytest.mark.parametrize("case", ACCEPTED_CASES, ids=ascii)
def test_valid_field_is_loaded_with_expected_value(loaded, case):
    field, _, expected_value = case
    assert loaded[ACCEPTED_CASES.index(case)][field] == expected_value


def test_rejected_row_lists_all_errors_in_rule_order_and_has_normalized_date(spark):
    invalid_row = make_landing_row(
        "T2", explicit="?", loudness="5.00", release_date="1/2/0099", track_name=""
    )
    valid_df, rejected_df = split_valid_rejected(
        collect_errors(make_landing_df(spark, [make_landing_row(), invalid_row]))
    )
    expected_reason = (
        "track_name is null or empty; release_date unrealistic: 1/2/0099; "
        "loudness out of range (-60 to 0 dBFS): 5.0; explicit must be 0 or 1: ?"
    )
    assert rows_of(valid_df, "track_id") == [("T1",)]
    assert rows_of(
        rejected_df, "release_date", "error_reason", "ingestion_timestamp"
    ) == [("0099-02-01", expected_reason, RUN_TIME)]


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def test_fast_path_never_accepts_values_rejected_by_full_validation(spark):
    texts = (
        generate_all_strings("012569.- \n", 5)
        + ["9" * n for n in range(15, 22)]
        + ["true", "TRUE", WIDE_SPACE]
    )
    df = make_df(spark, [(text,) for text in texts], "text string")
    df = df.withColumns({rule.field: F.col("text") for rule in TRACK_RULES})
    fast_path_rules = [rule for rule in TRACK_RULES if rule.plainly_valid]
    missed_errors = (
        F.when(
            F.col("text").rlike(rule.plainly_valid),
            replace(rule, plainly_valid=None).message,
        )
        for rule in fast_path_rules
    )
    assert (
        df.select("text", F.coalesce(*missed_errors).alias("message"))
        .dropna()
        .collect()
        == []
    )


def test_parse_number_matches_python_float_for_plain_finite_values(spark):
    def parse_with_float(text):
        try:
            number = float(text)
        except ValueError:
            return None
        return number if math.isfinite(number) and not set(text) & set("_ ") else None

    texts_df = make_df(
        spark,
        [
            (text,)
            for text in generate_all_strings("09.e+-_ dx", 4)
            + ["9e999", "inf", "0x1p3"]
        ],
        "t string",
    )
    for text, number in texts_df.select("t", parse_number(F.col("t"))).collect():
        assert number == parse_with_float(text), text


def test_parse_date_matches_strptime_with_four_digit_years(spark):
    def parse_with_strptime(text):
        for date_format in ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y", "%Y/%m/%d"):
            try:
                return datetime.strptime(text, date_format).date().isoformat()
            except ValueError:
                continue
        return None

    date_parts = [
        "0",
        "2",
        "02",
        "10",
        "13",
        "29",
        "31",
        "002",
        "0000",
        "1582",
        "1900",
        "2024",
        "12024",
        "+202",
    ]
    texts = [
        (f"{a}{sep1}{b}{sep2}{c}",)
        for a, b, c in itertools.product(date_parts, repeat=3)
        for sep1, sep2 in ("--", "//", "-/")
    ]
    for text, parsed_date in (
        make_df(spark, texts, "t string")
        .select("t", parse_date(F.col("t")).cast("string"))
        .collect()
    ):
        assert parsed_date == parse_with_strptime(text), text
