"""Test searches and repairs that SQL cannot express against plain Python on synthetic data."""

import math
from collections import defaultdict
from functools import cache

import pytest

from footfall import Clickstream
from footfall.jobs import upkeep
from footfall.operators import audiences, lookup, patterns
from footfall.plans import content, funnels, navigation, trends
from footfall.sources.tables import ORDERS, SESSIONS, VIEWS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    run_reference_query,
    collect_sorted_rows,
    make_views_from_routes,
    write_data_set,
)


@pytest.fixture
def never_broadcast(as_if_large, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)


def brute_force_sequences(data):
    buyers = {
        session_id
        for (session_id,) in run_reference_query(
            data, "SELECT website_session_id FROM purchases"
        )
    }
    routes = run_reference_query(
        data,
        """SELECT website_session_id, list(pageview_url ORDER BY website_pageview_id) FROM views
           WHERE website_session_id NOTNULL AND pageview_url NOTNULL GROUP BY ALL""",
    )

    def extend_prefix(prefix, suffixes):
        if len(prefix) > 1:
            yield prefix, len(suffixes), len(buyers & suffixes.keys()), len(
                suffixes
            ) / len(routes)
        suffixes_by_url = defaultdict(dict)
        for session_id, suffix in suffixes.items():
            for url in set(suffix):
                suffixes_by_url[url][session_id] = suffix[suffix.index(url) + 1 :]
        for url, next_suffixes in suffixes_by_url.items():
            if len(next_suffixes) >= max(20, len(routes) / 100):
                yield from extend_prefix([*prefix, url], next_suffixes)

    return extend_prefix([], dict(routes))


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_frequent_sequences_match_a_depth_first_search(
    spark, request, monkeypatch, data
):
    monkeypatch.setattr(patterns, "LONG_SESSION_VIEWS", 8)
    data = request.getfixturevalue(data)
    assert_same_rows(
        funnels.frequent_page_sequences(spark, data), brute_force_sequences(data)
    )


def test_related_pages_match_sql_with_many_url_buckets(
    awkward, never_broadcast, monkeypatch
):
    monkeypatch.setattr(audiences, "URLS_PER_LANE", 2)
    report = navigation.related_pages
    assert_matches_sql(
        report(awkward.spark, awkward.location), report, awkward.location
    )


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_conversion_shifts_minimize_segmentation_cost(spark, request, data):
    data = request.getfixturevalue(data)
    periods = collect_sorted_rows(trends.conversion_shifts(spark, data))
    daily_counts = run_reference_query(
        data,
        """SELECT utm_source, created_at::DATE, count(*), count(*) FILTER (bought > 0)
           FROM $sessions_with_orders GROUP BY ALL""",
    )
    assert {row[0] for row in periods} == {row[0] for row in daily_counts}
    for source in {row[0] for row in daily_counts}:
        source_periods = [row[1:] for row in periods if row[0] == source]
        assert_least_cost(
            source_periods, [row[1:] for row in daily_counts if row[0] == source]
        )


def assert_least_cost(periods, days):
    def sum_counts(segment):
        return sum(day[1] for day in segment), sum(day[2] for day in segment)

    def segment_cost(sessions, buyers):
        loss = -sum(
            count * math.log(count / sessions)
            for count in (buyers, sessions - buyers)
            if count
        )
        return loss + 2 * math.log(sum_counts(days)[0] + 1)

    @cache
    def min_cost(end):
        return min(
            (min_cost(n) + segment_cost(*sum_counts(days[n:end])) for n in range(end)),
            default=0,
        )

    segments = [
        [day for day in days if first <= day[0] <= last]
        for _, first, last, *_ in periods
    ]
    assert [day for segment in segments for day in segment] == days
    assert [row[3:5] for row in periods] == list(map(sum_counts, segments))
    assert sum(segment_cost(*row[3:5]) for row in periods) == pytest.approx(
        min_cost(len(days))
    )


def test_conversion_shifts_detect_change_point_date(spark, tmp_path):
    sessions = [
        (n, make_timestamp("2013-01-01", n // 100 * 86_400), *[None] * 5)
        for n in range(1000)
    ]
    orders = [
        (n, time, n, 1) for n, time, *_ in sessions if n % 100 < (5 if n < 600 else 30)
    ]
    data = write_data_set(tmp_path, {SESSIONS: sessions, ORDERS: orders})
    periods = [
        (row[1], row[2].day, row[-1])
        for row in trends.conversion_shifts(spark, data).collect()
    ]
    assert_same_rows(periods, [(1, 1, 0.05), (2, 7, 0.3)])


def test_site_search_terms_count_searches_exits_refinements_and_buyers(spark, tmp_path):
    routes = [
        [
            "/search?q=+Teddy+Bear&page=2",
            None,
            "/search?q=teddy+bear#top",
            "/search?q=É%20/x",
        ],
        ["/search?q=+", "/Search?q=x", "/search?q=teddy bear", "/cart"],
    ]
    orders = [
        (1, make_timestamp("2013-01-01", 2), 1, 100),
        (2, make_timestamp("2013-01-01", 5), 2, 100),
    ]
    data = write_data_set(
        tmp_path, {VIEWS: make_views_from_routes(*routes) * 2, ORDERS: orders}
    )
    expected = [("teddy bear", 3, 2, 0, 1, 1), ("É%20", 1, 1, 1, 0, 0)]
    assert_same_rows(content.site_search_terms(spark, data), expected)


def test_tag_repair_uses_most_frequent_spelling_and_is_idempotent(spark, tmp_path):
    sources = [
        "gsearch",
        "gsearch",
        "G-Search ",
        "ｇsearch",
        "NULL",
        " - ",
        None,
        "b",
        "B",
        "É",
        "é",
    ]
    sessions = [
        (n, make_timestamp("2013-01-01"), tag, None, "G-Search ", None, tag)
        for n, tag in enumerate(sources)
    ]
    data = write_data_set(tmp_path / "data", {SESSIONS: sessions + sessions[2:3] * 5})
    changes = {
        "G-Search ": "gsearch",
        "ｇsearch": "gsearch",
        "NULL": None,
        " - ": None,
        "b": "B",
    }
    repairs = upkeep.repair_campaign_tags(spark, data, str(tmp_path))
    assert_same_rows(
        repairs, [("utm_source", *change, 1) for change in changes.items()]
    )

    repaired = Clickstream(spark, str(tmp_path / "repaired"))
    expected = [(*row[:2], changes.get(row[2], row[2]), *row[3:]) for row in sessions]
    assert_same_rows(repaired.sessions, expected)
    assert upkeep.repair_campaign_tags(spark, repaired.location).isEmpty()


def test_expiry_accounts_for_every_view(spark, any_data):
    assert_matches_sql(
        upkeep.expire_old_views(spark, any_data), upkeep.expire_old_views, any_data
    )


def test_expiry_is_idempotent(spark, awkward, tmp_path):
    upkeep.expire_old_views(spark, awkward.location, f"{tmp_path}/1")
    rerun_result = upkeep.expire_old_views(spark, f"{tmp_path}/1/kept", f"{tmp_path}/2")
    assert rerun_result.filter("expired_views > 0").isEmpty()
    first_views, second_views = (
        Clickstream(spark, f"{tmp_path}/{run}/kept").views for run in (1, 2)
    )
    assert_same_rows(first_views, second_views)
    assert first_views.subtract(awkward.views).isEmpty()
