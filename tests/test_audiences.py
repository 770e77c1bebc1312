"""Test related pages with identical page sets and more crawlers than can be handled separately."""

import random

from footfall.operators import audiences
from footfall.plans import navigation
from footfall.sources.tables import VIEWS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    recorded_writes,
    make_views_from_routes,
    write_data_set,
)


def test_identical_page_sets_are_grouped_before_pairing(spark):
    views = make_dataframe(
        spark,
        VIEWS,
        make_views_from_routes(
            *[["/a", "/b"], ["/b", "/a", "/b"], ["/a"], ["/a"]] * 100
        ),
    )
    with recorded_writes() as writes:
        related = audiences.related_pages(views)
    assert_same_rows(related, [("/a", 1, "/b", 200, 0.5), ("/b", 1, "/a", 200, 0.5)])
    assert max(write.rows for write in writes) == 3


def test_related_pages_include_all_crawler_sessions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(audiences, "LONG_SESSION_VIEWS", 15)
    rng = random.Random(0)
    urls = [f"/{n}" for n in range(60)]
    routes = [rng.sample(urls, rng.randint(2, 20)) for _ in range(100)]
    data = write_data_set(
        tmp_path, {VIEWS: make_views_from_routes(*routes, *routes[:10])}
    )
    assert_matches_sql(
        navigation.related_pages(spark, data), navigation.related_pages, data
    )
