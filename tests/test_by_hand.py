"""Test reports on small synthetic inputs against hand-calculated results."""

import pytest

from footfall.operators import channels as channel_rules
from footfall.plans import channels, quality, shop, trends
from footfall.sources.tables import CHANNEL_RULES, ORDERS, SESSIONS, VIEWS
from tests.support import (
    assert_same_rows,
    make_timestamp,
    get_physical_plan,
    make_views_from_routes,
    write_data_set,
)


def make_traffic(*groups):
    """Build session and order rows from (date, device, session count, buyer count) tuples."""
    sessions, orders = [], []
    for day, device, session_count, buyer_count in groups:
        ids = range(len(sessions), len(sessions) + session_count)
        sessions += [
            (n, make_timestamp(day), "gsearch", "nonbrand", "ad", device, None)
            for n in ids
        ]
        orders += [(n, make_timestamp(day), n, 100) for n in ids[:buyer_count]]
    return {SESSIONS: sessions, ORDERS: orders}


def test_bid_factors_are_smoothed_toward_one(spark, tmp_path):
    data = make_traffic(
        ("2013-01-01", "desktop", 100, 30), ("2013-01-01", "mobile", 100, 10)
    )
    factors = channels.ad_bid_factors(spark, write_data_set(tmp_path, data))
    expected = [("desktop", 20.0, 50 / 40), ("mobile", 20.0, 30 / 40)]
    assert_same_rows(
        factors.select("device_type", "expected_buyers", "bid_factor"), expected
    )


def test_conversion_change_is_decomposed_into_rate_and_mix_effects(spark, tmp_path):
    data = make_traffic(
        ("2013-01-01", "desktop", 30, 6),
        ("2013-01-01", "mobile", 10, 1),
        ("2013-02-01", "desktop", 10, 2),
        ("2013-02-01", "mobile", 30, 3),
        ("2013-03-01", "desktop", 10, 4),
        ("2013-03-01", "mobile", 30, 3),
    )
    effects = trends.conversion_change_causes(spark, write_data_set(tmp_path, data))
    expected = [(0.175, None, None), (0.125, 0.0, -0.05), (0.175, 0.05, 0.0)]
    assert_same_rows(effects.select("cvr", "rate_effect", "mix_effect"), expected)


def test_order_delays_count_calendar_days(spark, tmp_path):
    sessions = [(1, make_timestamp("2013-01-01T23:59"), None, None, None, None, None)]
    orders = [
        (1, make_timestamp("2013-01-01T23:59:59"), 1, 100),
        *[(2, make_timestamp("2013-01-02"), 1, 200)] * 2,
        (3, make_timestamp("2013-01-02T23:00"), 1, None),
        (4, make_timestamp("2013-01-09"), 1, 400),
        (5, make_timestamp("2013-01-09"), 99, 800),
    ]
    data = write_data_set(tmp_path, {SESSIONS: sessions, ORDERS: orders})
    expected = [(0, 1, 100, 0.25), (1, 2, 200, 0.75), (8, 1, 400, 1.0)]
    assert_same_rows(trends.order_delays(spark, data), expected)


def test_twenty_views_in_a_minute_flag_session_as_crawler(spark, tmp_path):
    views = make_views_from_routes(
        ["/a"] * 19 + ["/b"], ["/a"] * 19, ["/b", "/b", "/b", "/c"]
    )
    impact = quality.crawler_impact(spark, write_data_set(tmp_path, {VIEWS: views * 2}))
    assert_same_rows(impact, [("/a", 38, 19, 0.5), ("/b", 4, 1, 0.25)])


def test_checkout_step_is_missed_only_without_exact_url_match(spark, tmp_path):
    views = make_views_from_routes(
        ["/cart"],
        ["/Cart/", "/cart"],
        ["/CART"],
        ["/cart?x=1", "/cart#top"],
        ["/cart-2"],
    )
    steps = quality.misspelt_checkout_steps(
        spark, write_data_set(tmp_path, {VIEWS: views})
    )
    assert_same_rows(
        steps.filter("counted_sessions + missed_sessions > 0"), [(3, shop.CART, 2, 2)]
    )


@pytest.mark.parametrize("rules_at_once", [2, 100])
def test_session_channels_use_matching_rule_with_lowest_id(
    spark, tmp_path, monkeypatch, rules_at_once
):
    monkeypatch.setattr(channel_rules, "RULES_AT_ONCE", rules_at_once)
    rules = [
        (9, "tagged", "*", "brand", "*"),
        (5, "direct", None, "*", None),
        (2, "g", "g", "*", "*"),
    ]
    tags = [
        ("g", "brand", None),
        (None, "brand", None),
        (None, "brand", "x"),
        ("*", None, None),
    ]
    sessions = [
        (n, make_timestamp("2013-01-01"), source, campaign, None, None, referrer)
        for n, (source, campaign, referrer) in enumerate(tags)
    ]
    data = write_data_set(tmp_path, {SESSIONS: sessions * 2, CHANNEL_RULES: rules})
    result = channels.session_channels(spark, data)
    assert "Join" not in get_physical_plan(
        result
    ) and "Generate" not in get_physical_plan(result)
    assert_same_rows(
        result, [(0, 2, "g"), (1, 5, "direct"), (2, 9, "tagged"), (3, None, None)]
    )
