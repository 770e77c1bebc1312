"""A/B test results and revenue impact for the landing and billing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.columns import CONTENT, CREATED_AT, DEVICE, SESSION_ID, URL, VIEW_ID
from footfall.functions.base import indicator
from footfall.functions.calendar import Period
from footfall.functions.ratios import PERCENT
from footfall.models import bootstrap, uplift
from footfall.models.propensity import at_night
from footfall.operators import experiments
from footfall.operators.cohorts import (
    prefilter_active_sessions,
    prefilter_by_cohort,
    session_cohort,
    deduplicate_sessions,
)
from footfall.operators.conversion import compute_landing_conversion, with_orders
from footfall.operators.landing import landing_pages
from footfall.plans import shop
from footfall.sources.clickstream import Clickstream
from footfall.sources.scratch import materialise

BILLING_VERSIONS = {shop.BILLING: 1, shop.BILLING_2: 2}
BILLING_REVIEW_MONTH = Period("2012-10-30", "2012-11-30")
POST_LANDER_TEST_PERIOD = Period.after(shop.LANDER_TEST_PERIOD.end)
VISITOR_ATTRIBUTES = (DEVICE, CONTENT, "at_night")


def _get_billing_exposures(views: DataFrame) -> DataFrame:
    """Return billing test exposures, starting at the first view of the new page.

    That view marks the start of the test more precisely than the configured date.
    """
    start_view_id = (
        views.filter(col(URL) == shop.BILLING_2).agg(F.min(VIEW_ID)).scalar()
    )
    before_test_end = Period(end=shop.BILLING_TEST_PERIOD.end).contains(CREATED_AT)
    in_test_period = (col(VIEW_ID) >= start_view_id) & before_test_end
    return experiments.get_variant_exposures(
        views, BILLING_VERSIONS, shop.THANK_YOU, in_test_period
    )


def billing_exposures(spark: SparkSession, data: str) -> DataFrame:
    """Return the billing page variants each test session saw and whether it converted."""
    return _get_billing_exposures(Clickstream(spark, data).views).withColumnsRenamed(
        {"variant": "bill_version", "reached_goal": "made_it_to_thankyou"}
    )


def billing_ab_test(spark: SparkSession, data: str) -> DataFrame:
    """Return the session count and abandonment rate for each billing page variant."""
    summary = experiments.summarize_variants(
        _get_billing_exposures(Clickstream(spark, data).views)
    )
    return summary.withColumnsRenamed(
        {"variant": "bill_version", "abandon_rate": "abandon_rate_percent"}
    )


def billing_revenue_lift(spark: SparkSession, data: str) -> DataFrame:
    """Compute the new billing page's revenue lift per session and over a month of traffic."""
    analysis_period = Period(shop.BILLING_TEST_PERIOD.start, BILLING_REVIEW_MONTH.end)
    site = prefilter_active_sessions(Clickstream(spark, data), analysis_period)
    return experiments.compute_revenue_lift(
        site.views,
        site.orders,
        *BILLING_VERSIONS,
        shop.BILLING_TEST_PERIOD,
        BILLING_REVIEW_MONTH
    )


def _load_lander_test_clickstream(spark: SparkSession, data: str) -> Clickstream:
    return prefilter_active_sessions(Clickstream(spark, data), shop.LANDER_TEST_PERIOD)


def _get_lander_test_landings(
    site: Clickstream, views: DataFrame | None = None
) -> DataFrame:
    paid_sessions = None
    if views is None:
        views = site.views
        paid_sessions = session_cohort(site.sessions, **shop.PAID_SEARCH)
    return landing_pages(
        views, paid_sessions, shop.LANDER_TEST_PERIOD, with_bounces=False
    )


def _get_post_test_sessions(site: Clickstream) -> DataFrame:
    return session_cohort(site.sessions, POST_LANDER_TEST_PERIOD, **shop.PAID_SEARCH)


def _get_visitor_attributes(sessions: DataFrame) -> DataFrame:
    return deduplicate_sessions(sessions.select("*", at_night()), *VISITOR_ATTRIBUTES)


def _get_lander_test_visitors(site: Clickstream) -> DataFrame:
    landings = landing_pages(
        site.views,
        period=shop.LANDER_TEST_PERIOD,
        urls=shop.LANDER_TEST_PAGES,
        with_bounces=False,
    )
    paid_visitors = _get_visitor_attributes(
        session_cohort(site.sessions, **shop.PAID_SEARCH)
    )
    has_order = indicator(col("order_count") > 0).alias("ordered")
    test_sessions = with_orders(landings.join(paid_visitors, SESSION_ID), site.orders)
    return test_sessions.select(
        SESSION_ID, *VISITOR_ATTRIBUTES, "landing_page", has_order
    )


def lander_conversion(
    spark: SparkSession, data: str, views: DataFrame | None = None
) -> DataFrame:
    """Return orders per 100 paid search sessions by landing page during the landing page test.

    A study can pass ``views`` from ``bounce.get_paid_search_views`` to reuse them.
    """
    site = (
        _load_lander_test_clickstream(spark, data)
        if views is None
        else Clickstream(spark, data)
    )
    return (
        compute_landing_conversion(
            _get_lander_test_landings(site, views),
            prefilter_by_cohort(site.orders, views),
            ratio=PERCENT,
        )
        .withColumnsRenamed({"order_count": "orders", "cvr": "cvr_percent"})
        .select("landing_page", "sessions", "orders", "cvr_percent")
    )


def lander_test_revenue(spark: SparkSession, data: str) -> DataFrame:
    """Estimate post-test incremental orders and revenue from the new landing page's lift."""
    site = Clickstream(spark, data)
    landings = _get_lander_test_landings(_load_lander_test_clickstream(spark, data))
    estimate = experiments.estimate_incremental_revenue(
        landings, _get_post_test_sessions(site), site.orders, *shop.LANDER_TEST_PAGES
    )
    return estimate.withColumnsRenamed({"old_cvr": "home_cvr", "new_cvr": "lander_cvr"})


def lander_lift_interval(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the landing page's lift in orders per session with a 95% confidence interval."""
    site = _load_lander_test_clickstream(spark, data)
    test_sessions = with_orders(_get_lander_test_landings(site), site.orders)
    return bootstrap.lift_interval(
        test_sessions, *shop.LANDER_TEST_PAGES
    ).withColumnsRenamed(
        {"old_sessions": "home_sessions", "new_sessions": "lander_sessions"}
    )


def lander_uplift(spark: SparkSession, data: str) -> DataFrame:
    """Recommend a landing page for each post-test paid search session.

    The uplift model is trained on the A/B test, with device, ad creative and time of day features.
    """
    test_visitors = _get_lander_test_visitors(
        _load_lander_test_clickstream(spark, data)
    )
    model = uplift.PageUpliftModel(
        test_visitors, VISITOR_ATTRIBUTES, *shop.LANDER_TEST_PAGES
    )
    return model.choose(
        _get_visitor_attributes(_get_post_test_sessions(Clickstream(spark, data)))
    )


def lander_uplift_holdout(spark: SparkSession, data: str) -> DataFrame:
    """Evaluate the ``lander_uplift`` model on a held-out half of the A/B test sessions."""
    test_visitors = materialise(
        _get_lander_test_visitors(_load_lander_test_clickstream(spark, data)),
        "tested-visitors",
    )
    return uplift.held_out_uplift(
        test_visitors, VISITOR_ATTRIBUTES, *shop.LANDER_TEST_PAGES
    )


def page_test_readout(spark: SparkSession, data: str) -> DataFrame:
    """Return sample sizes, conversions, lift and significance for each configured page test."""
    site = Clickstream(spark, data)
    return experiments.page_test_readout(site.views, site.page_tests)


def page_test_progress(spark: SparkSession, data: str) -> DataFrame:
    """Return daily running totals and a sample ratio mismatch score for each page test."""
    site = Clickstream(spark, data)
    return experiments.compute_page_test_progress(site.views, site.page_tests)
