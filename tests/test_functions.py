"""Unit tests for column expressions, run with ANSI mode on and off."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, struct, unix_micros

from tests import brute_force
from tests.samples import NO_BREAK_SPACE, WIDE_SPACE
from titlemart.functions import labels, numeric, parsing, periods, text
from titlemart.operators.tabular import create_local_table
from titlemart.session import settings


@pytest.fixture(
    params=["true", "false"], ids=["ansi", "lenient"], autouse=True, scope="module"
)
def ansi_mode(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def apply(
    spark: SparkSession,
    function: Callable[[str], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Evaluate a column function on the values. Repartitioning forces codegen instead of local evaluation."""
    df = (
        create_local_table(spark, [(value,) for value in values], f"x {data_type}")
        .coalesce(1)
        .repartition(1)
    )
    return [result for (result,) in df.select(function("x")).collect()]


def assert_maps(
    spark: SparkSession,
    function: Callable[[str], Column],
    cases: dict,
    data_type: str = "string",
) -> None:
    assert dict(zip(cases, apply(spark, function, list(cases), data_type))) == cases


def test_missing_markers_require_exact_case_sensitive_match(spark):
    cases = dict.fromkeys([None, *parsing.MISSING_MARKERS]) | {
        " N/A": " N/A",
        "none": "none",
        " ": " ",
    }
    assert_maps(spark, parsing.null_if_missing, cases)
    assert_maps(
        spark,
        lambda x: parsing.null_if_missing(x, ["\\N", "'"]),
        {"\\N": None, "'": None, "NA": "NA"},
    )
    assert_maps(spark, lambda x: parsing.null_if_missing(x, []), {"": ""})


def test_first_number_ignores_units(spark):
    cases = {"97 min": 97, "1 h 30 min": 1, "1,080 min": 1} | dict.fromkeys(
        ["unknown", "٩٧ min", "9" * 400, None]
    )
    assert_maps(spark, parsing.first_number, cases)


def test_start_year(spark):
    assert_maps(
        spark,
        parsing.start_year,
        {"2018–": 2018, "2008–2020": 2008, "19990101": 1999, "99": None},
    )


def test_decimal_number_accepts_only_finite_decimals(spark):
    invalid = dict.fromkeys(
        ["7,3", "7.3/10", "NaN", "Infinity", "1e999", "7d", "0x10", "7\n", ".", "-", ""]
    )
    assert_maps(
        spark,
        parsing.decimal_number,
        {" 7.3 ": 7.3, "-1": -1, "+.5": 0.5, "7.": 7, "1E2": 100} | invalid,
    )


def test_grouped_number(spark):
    assert_maps(
        spark,
        parsing.grouped_number,
        {"1,234,567": 1234567, "385,": 385, "many": None, "12 246": None},
    )
    assert_maps(
        spark,
        lambda x: parsing.grouped_number(x, strict=True),
        {"1,000": 1000, None: None},
    )
    with pytest.raises(PySparkException, match="Not a number: many"):
        apply(spark, lambda x: parsing.grouped_number(x, strict=True), ["many"])


def test_long_dates(spark):
    valid = [
        "May 1, 2020",
        "May 01, 2020",
        "mAY 1, 2020",
        f"May{NO_BREAK_SPACE} 1,\t2020",
    ]
    malformed = [
        "Nov 12, 2019",
        "May 1, 20",
        " May 1, 2020",
        "May 1, 2020\n",
        "2020-05-01",
        "2020",
        None,
    ]
    out_of_range = ["February 30, 2019", "May 0, 2020", "May 1, 0000"]
    cases = dict.fromkeys(valid, date(2020, 5, 1)) | dict.fromkeys(
        malformed + out_of_range
    )
    assert_maps(spark, lambda x: parsing.parse_date(x, parsing.LONG_DATE), cases)


def test_short_dates(spark):
    cases = {"5 Mar 1999": date(1999, 3, 5), "29 FEB 2000": date(2000, 2, 29)}
    cases |= dict.fromkeys(["29 Feb 1900", "5 March 1999"])
    assert_maps(spark, lambda x: parsing.parse_date(x, parsing.SHORT_DATE), cases)


def test_year_ranges(spark):
    cases = {
        " 2018 ": [2018, 2018],
        "2008–2020": [2008, 2020],
        "2018-": [2018, None],
        "c. 2018": [None, None],
    }
    assert_maps(spark, lambda x: array(*parsing.parse_year_range(x)), cases)


def test_awards(spark):
    cases = {
        "Won 2 Tin Comets. Another 13 wins & 1 nomination.": [15, 1],
        "NOMINATED FOR 3 Owls. ANOTHER 10 NOMINATIONS.": [0, 13],
        "Won a prize": [0, 0],
        None: [0, 0],
    }
    assert_maps(
        spark,
        lambda x: array(parsing.award_wins(x), parsing.award_nominations(x)),
        cases,
    )


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text(f"ab🎬,, \t\n{NO_BREAK_SPACE}{WIDE_SPACE}", max_size=12),
        min_size=100,
        max_size=100,
    )
)
def test_split_and_trim_match_python(spark, texts):
    def parse_with_python(value: str) -> tuple:
        items = [item.strip(brute_force.SPACE_CHARS) for item in value.split(",")]
        return (
            value.strip(brute_force.SPACE_CHARS),
            items[0],
            items,
            brute_force.names(value),
        )

    def parse_with_spark(x: str) -> Column:
        return struct(
            text.trim_spaces(x),
            text.first_item(x),
            text.list_items(x),
            text.distinct_items(x),
        )

    assert list(map(tuple, apply(spark, parse_with_spark, texts))) == list(
        map(parse_with_python, texts)
    )


def test_list_separator_is_a_single_literal_character(spark):
    assert_maps(
        spark,
        lambda x: text.list_items(x, "|"),
        {"a, b | c|": ["a, b", "c", ""], None: None},
    )
    with pytest.raises(ValueError):
        text.list_items("x", ", ")


def test_ellipsize_counts_code_points(spark):
    assert_maps(
        spark,
        text.ellipsize,
        {"🎬" * 20: "🎬" * 20, "🎬" * 21: "🎬" * 20 + "…", None: None},
    )


def test_calendar_columns(spark):
    cases = {date(2019, 11, 12): (2019, 11, 12, 4, "November"), None: (None,) * 5}
    assert_maps(
        spark, lambda x: struct(*periods.calendar_columns(x).values()), cases, "date"
    )


def test_decades(spark):
    assert_maps(
        spark,
        periods.bucket,
        {1939.0: 1930, 1940.0: 1940, 0.0: 0, None: None},
        "double",
    )


def test_utc_conversions_ignore_session_time_zone(spark):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30, 0, 1)
    cases = {new_york_dst_gap: 1741487400000001}
    assert_maps(
        spark,
        lambda x: unix_micros(periods.utc_ntz_to_timestamp(x)),
        cases,
        "timestamp_ntz",
    )
    cases = {new_york_dst_gap: new_york_dst_gap}
    assert_maps(
        spark,
        lambda x: periods.timestamp_to_utc_ntz(periods.utc_ntz_to_timestamp(x)),
        cases,
        "timestamp_ntz",
    )


def test_round_to_uses_binary_value(spark):
    assert_maps(
        spark,
        lambda x: numeric.round_to(x, 2),
        {8.075: 8.07, 0.125: 0.13, -0.125: -0.13},
        "double",
    )


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([8.0, 8.1, 8.1, 8.1], 8.08),
        ([-8.0, -8.1, -8.1, -8.1], -8.08),
        ([1.005, None], 1.01),
        ([None], None),
        ([8e12 + 1, 0.01], 4e12 + 0.51),
        ([1e300, 1.0], 5e299),
    ],
)
def test_rounded_mean_uses_decimal_value(spark, values, mean):
    assert apply(spark, lambda x: numeric.rounded_mean(x, 2), values, "double") == [
        mean
    ]


@pytest.mark.parametrize(
    ("pairs", "correlation"),
    [
        ([(1.0, 2.0), (2.0, 1.0), (None, 50.0)], -1.0),
        ([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (5.0, None)], None),
        ([(1.0, 2.0)], None),
        ([], None),
    ],
)
def test_pearson_uses_complete_pairs_and_returns_null_when_undefined(
    spark, pairs, correlation
):
    df = create_local_table(spark, pairs, "x double, y double")
    assert (
        df.agg(numeric.round_to(numeric.pearson("x", "y"), 9)).first()[0] == correlation
    )


def test_rating_band_lower_bounds_are_inclusive(spark):
    cases = {
        8.0: "excellent",
        7.9: "good",
        6.5: "good",
        6.4: "average",
        5.0: "average",
        4.9: "below_average",
    }
    assert_maps(spark, labels.rating_band, cases | {None: None}, "double")


def test_outlier_thresholds_are_exclusive(spark):
    cases = {
        2.001: "high",
        2.0: "normal",
        2.0000000000000004: "normal",
        -2.0: "normal",
        -2.001: "low",
        None: "normal",
    }
    assert_maps(spark, labels.outlier_class, cases, "double")


def test_direction(spark):
    assert_maps(
        spark,
        labels.direction,
        {0.0: "non_negative", -0.1: "negative", None: None},
        "double",
    )


def test_recode(spark):
    assert_maps(
        spark, lambda x: labels.recode(x, {"a": 1}), {"a": 1, "b": None, None: None}
    )
