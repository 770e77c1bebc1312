from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from footfall import Period, Ratio
from footfall.functions import calendar
from footfall.functions.ratios import PERCENT
from footfall.functions.steps import Step, step_number
from footfall.functions.urls import extract_host, extract_section
from footfall.sources.scratch import create_literal_table
from tests.support import make_timestamp


def evaluate(spark, expression, schema, rows):
    return (
        create_literal_table(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_percent_rounds_half_up_and_is_null_for_zero_denominator(spark):
    pairs = [(23, 160), (1, 0), (0, 0), (None, 3), (2**62, 2**63 - 1)]
    rates = evaluate(spark, PERCENT("n", "d"), "n bigint, d bigint", pairs)
    assert rates == [14.38, None, None, None, 50.0]


@settings(max_examples=10, deadline=None)
@given(places=st.integers(0, 6), percent=st.booleans(), scale=st.integers(1, 10**15))
def test_ratio_matches_decimal_arithmetic(spark, places, percent, scale):
    pairs = [(n * scale, d * scale) for d in (3, 16, 160, 3200) for n in range(200)]
    with localcontext(prec=60):
        quotients = [Decimal(n * (100 if percent else 1)) / d for n, d in pairs]
        expected = [
            float(q.quantize(Decimal(10) ** -places, ROUND_HALF_UP)) for q in quotients
        ]
    ratio = Ratio(places, percent)
    assert evaluate(spark, ratio("n", "d"), "n bigint, d bigint", pairs) == expected


@pytest.mark.parametrize(
    ("closed", "at_start", "at_end"),
    [
        ("both", True, True),
        ("left", True, False),
        ("right", False, True),
        ("neither", False, False),
    ],
)
def test_period_bounds_are_at_midnight(spark, closed, at_start, at_end):
    offsets = (-1e-6, 0, 1e-6)
    times = [
        (make_timestamp(day, offset),)
        for day in ("2013-01-01", "2013-01-05")
        for offset in offsets
    ]
    in_period = Period("2013-01-01", date(2013, 1, 5), closed).contains("t")
    assert evaluate(spark, in_period, "t timestamp_ntz", times) == [
        *(False, at_start, True),
        *(True, at_end, False),
    ]


def test_period_rejects_invalid_closed_value():
    with pytest.raises(ValueError, match="closed"):
        Period("2013-01-01", closed="open")


def test_weeks_span_year_boundary(spark):
    times = [
        (make_timestamp("2012-12-30"),),
        (make_timestamp("2013-01-05 23:59:59"),),
        (make_timestamp("2013-01-06"),),
    ]
    sundays = evaluate(spark, calendar.sunday_of("t"), "t timestamp_ntz", times)
    mondays = evaluate(spark, calendar.truncate_to_week("t"), "t timestamp_ntz", times)
    assert sundays == [date(2012, 12, 30), date(2012, 12, 30), date(2013, 1, 6)]
    assert mondays == [date(2012, 12, 24), date(2012, 12, 31), date(2012, 12, 31)]


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    rows = [
        (make_timestamp("2013-03-10 01:30:00.5"), make_timestamp("2013-03-10 02:30"))
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, calendar.truncate_to_hour("b"), schema, rows) == [
        make_timestamp("2013-03-10 02:00")
    ]
    assert evaluate(spark, calendar.whole_seconds_between("a", "b"), schema, rows) == [
        3599
    ]
    assert evaluate(spark, calendar.whole_seconds_between("b", "a"), schema, rows) == [
        -3600
    ]


@pytest.mark.parametrize(
    ("url", "host"),
    [
        ("HTTPS://WWW.Shop.Example:8080/a?b=http://c.example", "shop.example"),
        ("https://www.www.shop.example#top", "www.shop.example"),
        ("https://ÄB.example ", "Äb.example "),
        ("https://www./path", None),
        ("shop.example", None),
    ],
)
def test_extract_host(spark, url, host):
    assert evaluate(spark, extract_host("url"), "url string", [(url,)]) == [host]


def test_extract_section(spark):
    paths = [("/blog/one",), ("/search?q=a/b",), ("/home#top",), ("",), (None,)]
    sections = evaluate(spark, extract_section(col("path")), "path string", paths)
    assert sections == ["/blog", "/search", "/home", "", None]


def test_step_number_returns_last_matching_step(spark):
    steps = [
        Step("one", "/a"),
        Step("two", "/b", alternatives=("/c",)),
        Step("three", "/a"),
    ]
    urls = [("/a",), ("/c",), ("/d",), (None,)]
    assert evaluate(spark, step_number(steps), "pageview_url string", urls) == [
        3,
        2,
        0,
        0,
    ]
