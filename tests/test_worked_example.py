"""Test reports against hand-calculated results for eleven synthetic sessions."""

from datetime import date

import pytest

from footfall import Clickstream
from footfall.operators import experiments as experiment_operators
from footfall.operators.cohorts import session_cohort
from footfall.operators.conversion import compute_conversion
from footfall.operators.funnels import with_funnel_rates
from footfall.plans import bounce, channels, content, experiments, funnels, shop, trends
from footfall.sources.tables import ORDERS, SESSIONS, VIEWS
from tests.support import assert_same_rows, make_timestamp, write_data_set

GSEARCH_REFERRER = "https://www.gsearch.example"
B = "https://www.bsearch.example"
SOCIAL_REFERRER = "https://social.example"
PAID_SEARCH_TAGS = ("gsearch", "nonbrand", "g_ad_1")

EXAMPLE = {
    SESSIONS: [
        (
            1,
            make_timestamp("2012-06-18 23:59"),
            *PAID_SEARCH_TAGS,
            "desktop",
            GSEARCH_REFERRER,
        ),
        (
            2,
            make_timestamp("2012-06-23 10:00"),
            *PAID_SEARCH_TAGS,
            "mobile",
            GSEARCH_REFERRER,
        ),
        (
            3,
            make_timestamp("2012-06-24 10:00"),
            *PAID_SEARCH_TAGS,
            "desktop",
            GSEARCH_REFERRER,
        ),
        (
            4,
            make_timestamp("2012-06-25 10:00"),
            *PAID_SEARCH_TAGS,
            "desktop",
            GSEARCH_REFERRER,
        ),
        (
            5,
            make_timestamp("2012-07-02 09:00"),
            "bsearch",
            "nonbrand",
            "b_ad_1",
            "mobile",
            B,
        ),
        (
            6,
            make_timestamp("2012-07-03 09:00"),
            None,
            None,
            None,
            "desktop",
            GSEARCH_REFERRER,
        ),
        (7, make_timestamp("2012-07-04 09:00"), None, None, None, "mobile", None),
        (
            8,
            make_timestamp("2012-07-05 09:00"),
            "gsearch",
            "brand",
            "g_ad_2",
            "desktop",
            GSEARCH_REFERRER,
        ),
        (
            9,
            make_timestamp("2012-07-06 09:00"),
            "social",
            "pilot",
            "s_ad_1",
            "mobile",
            SOCIAL_REFERRER,
        ),
        (
            10,
            make_timestamp("2012-07-28"),
            *PAID_SEARCH_TAGS,
            "mobile",
            GSEARCH_REFERRER,
        ),
        (
            11,
            make_timestamp("2012-07-28", 1),
            *PAID_SEARCH_TAGS,
            "desktop",
            GSEARCH_REFERRER,
        ),
    ],
    VIEWS: [
        (1, make_timestamp("2012-06-18 23:59"), 1, shop.HOME),
        (2, make_timestamp("2012-06-19 00:01"), 1, shop.LANDER_1),
        (3, make_timestamp("2012-06-23 10:00"), 2, shop.HOME),
        (4, make_timestamp("2012-06-24 10:00"), 3, shop.LANDER_1),
        *(
            (5 + n, make_timestamp("2012-06-24 10:01", 60 * n), 3, s.url)
            for n, s in enumerate(shop.CHECKOUT)
        ),
        (11, make_timestamp("2012-06-25 10:00"), 4, shop.HOME),
        (12, make_timestamp("2012-06-25 10:00"), 4, shop.CART),
        (13, make_timestamp("2012-07-02 09:00"), 5, shop.HOME),
        (14, make_timestamp("2012-07-02 09:01"), 5, shop.THANK_YOU),
        (15, make_timestamp("2012-07-02 09:02"), 5, shop.BILLING),
        (16, make_timestamp("2012-07-02 09:03"), 5, shop.BILLING_2),
        (17, make_timestamp("2012-07-03 09:00"), 6, shop.HOME),
        (18, make_timestamp("2012-07-03 09:01"), 6, shop.BILLING_2),
        (19, make_timestamp("2012-07-05 09:00"), 8, shop.PRODUCTS),
        (20, make_timestamp("2012-07-06 09:00"), 9, shop.LANDER_2),
        (21, make_timestamp("2012-07-10 09:00"), 99, shop.HOME),
        (22, make_timestamp("2012-07-28"), 10, shop.LANDER_1),
        (23, make_timestamp("2012-07-28", 1), 11, shop.HOME),
    ],
    ORDERS: [
        (1, make_timestamp("2012-06-24 10:06"), 3, 4999),
        (2, make_timestamp("2012-06-24 10:30"), 3, 1999),
        (3, make_timestamp("2012-07-02 09:01"), 5, 4999),
    ],
}

EXPECTED = {
    bounce.lander_bounce_rate: [(shop.HOME, 2, 1, 50.0), (shop.LANDER_1, 3, 1, 33.33)],
    bounce.weekly_bounce_rate: [
        (date(2012, 6, 18), 3, 1, 33.33),
        (date(2012, 6, 25), 1, 0, 0.0),
        (date(2012, 7, 23), 2, 2, 100.0),
    ],
    funnels.funnel_clickthrough: [(None,) * 6],
    content.top_entry_pages: [
        (7, shop.HOME),
        (2, shop.LANDER_1),
        (1, shop.LANDER_2),
        (1, shop.PRODUCTS),
    ],
    channels.ad_content_conversion: [
        ("g_ad_2", 1, 0, 0.0),
        ("s_ad_1", 1, 0, 0.0),
        ("b_ad_1", 1, 1, 1.0),
        (None, 2, 0, 0.0),
        ("g_ad_1", 6, 2, 0.3333),
    ],
    channels.weekly_device_source_sessions: [
        (date(2012, 6, 18), 2, 1, 0, 0, 1),
        (date(2012, 6, 24), 2, 0, 0, 0, 2),
        (date(2012, 7, 2), 1, 0, 1, 0, 0),
        (date(2012, 7, 28), 2, 1, 0, 0, 1),
    ],
    channels.channel_groups: [
        ("paid_nonbrand", "gsearch", "nonbrand", GSEARCH_REFERRER),
        ("paid_nonbrand", "bsearch", "nonbrand", B),
        ("paid_brand", "gsearch", "brand", GSEARCH_REFERRER),
        ("organic_search", None, None, GSEARCH_REFERRER),
        ("direct_type_in", None, None, None),
        (None, "social", "pilot", SOCIAL_REFERRER),
    ],
    trends.monthly_site_cvr: [("2012-06", 4, 2, 50.0), ("2012-07", 7, 1, 14.29)],
    experiments.lander_conversion: [
        (shop.HOME, 2, 0, 0.0),
        (shop.LANDER_1, 3, 2, 66.67),
    ],
    experiments.billing_ab_test: [(2, 2, 1, 50.0)],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_data_set(tmp_path_factory.mktemp("example"), EXAMPLE)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_matches_expected_rows(spark, example, report):
    assert_same_rows(report(spark, example), EXPECTED[report])


def test_funnel_rate_can_exceed_100_percent_with_skipped_steps(spark, example):
    counts = funnels.build_checkout_stages(
        spark, example, shop.LANDER_TEST_PERIOD
    ).counts
    rates = with_funnel_rates(counts, shop.CHECKOUT).first()
    assert [rates[step.rate_column] for step in shop.CHECKOUT] == [
        25,
        100,
        200,
        50,
        100,
        100,
    ]


def test_session_exposed_to_both_variants_counts_in_each(spark, example):
    views = Clickstream(spark, example).views
    exposures = experiment_operators.get_variant_exposures(
        views, {shop.BILLING: "old", shop.BILLING_2: "new"}, shop.THANK_YOU
    )
    assert_same_rows(
        experiment_operators.summarize_variants(exposures),
        [("old", 2, 2, 0.0), ("new", 2, 1, 50.0)],
    )


def test_landing_by_time_keeps_all_views_tied_for_earliest(spark, example):
    landings = content.landing_by_time(spark, example).filter("website_session_id = 4")
    assert_same_rows(landings.select("landing_page"), [(shop.HOME,), (shop.CART,)])


@pytest.mark.parametrize(
    ("measure", "desktop_rate"), [("order_count", 1), ("buying_sessions", 0.5)]
)
def test_conversion_rate_by_order_count_and_buying_sessions(
    spark, example, measure, desktop_rate
):
    clickstream = Clickstream(spark, example)
    cohort = session_cohort(
        clickstream.sessions, shop.LANDER_TEST_PERIOD, **shop.PAID_SEARCH
    )
    rates = compute_conversion(
        cohort, clickstream.orders, ["device_type"], measure
    ).select("device_type", "cvr")
    assert_same_rows(rates, [("desktop", desktop_rate), ("mobile", 0)])


def test_stages_can_be_queried_as_sql_views(spark, example):
    view_names = bounce.build_bounce_stages(
        spark, example, shop.LANDER_TEST_PERIOD
    ).create_views("lander")
    assert view_names == [
        "lander_first_views",
        "lander_landing_pages",
        "lander_bounced_sessions",
    ]
    bounces = spark.sql(
        "SELECT min_pageview_id, b.week_start "
        "FROM lander_first_views JOIN lander_bounced_sessions b USING (website_session_id)"
    )
    assert_same_rows(bounces, [(3, date(2012, 6, 18)), (22, date(2012, 7, 23))])
