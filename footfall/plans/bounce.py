"""Paid search bounce rate reports comparing the new landing page with the home page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from footfall.columns import SESSION_ID
from footfall.functions.calendar import Period, truncate_to_week
from footfall.functions.ratios import PERCENT
from footfall.operators import landing
from footfall.operators.cohorts import prefilter_active_sessions, session_cohort
from footfall.plans import shop
from footfall.plans.stages import BounceStages
from footfall.sources.clickstream import Clickstream

# The months in which paid search traffic moved from the home page to the landing page.
SWITCHOVER_PERIOD = Period("2012-06-01", "2012-08-31")


def get_paid_search_views(site: Clickstream) -> DataFrame:
    """Return the views needed for paid search landings in the landing page test and switchover."""
    test_period = shop.LANDER_TEST_PERIOD
    combined_period = Period(
        min(test_period.start, SWITCHOVER_PERIOD.start),
        max(test_period.end, SWITCHOVER_PERIOD.end),
    )
    site = prefilter_active_sessions(site, combined_period)
    paid_sessions = session_cohort(site.sessions, **shop.PAID_SEARCH)
    return landing.prefilter_landing_views(site.views, paid_sessions, combined_period)


def build_bounce_stages(
    spark: SparkSession, data: str, period: Period, views: DataFrame | None = None
) -> BounceStages:
    """Build the bounce analysis stages for paid search sessions from their views in ``period``.

    Pass ``views`` from ``get_paid_search_views`` to skip reading the source exports.
    """
    paid_sessions = None
    if views is None:
        site = prefilter_active_sessions(Clickstream(spark, data), period)
        views = site.views
        paid_sessions = session_cohort(site.sessions, **shop.PAID_SEARCH)
    week_cols = {"week_start": truncate_to_week("first_seen")}
    landings = landing.landing_pages(
        views, paid_sessions, period, shop.LANDER_TEST_PAGES
    )
    return BounceStages(
        first_views=landing.first_pageviews(views, paid_sessions, period).withColumns(
            week_cols
        ),
        landing_pages=landings.withColumns(week_cols),
        bounced_sessions=landing.bounced_sessions(landings).withColumns(week_cols),
    )


def _build_bounce_report(stages: BounceStages, *group_cols: str) -> DataFrame:
    return landing.bounce_rate(
        stages.landing_pages, group_cols, PERCENT
    ).withColumnsRenamed(
        {"sessions": "total_sessions", "bounce_rate": "bounce_rate_percent"}
    )


def lander_bounce_rate(
    spark: SparkSession, data: str, views: DataFrame | None = None
) -> DataFrame:
    """Compare home page and new landing page bounce rates during the test, highest first."""
    report = _build_bounce_report(
        build_bounce_stages(spark, data, shop.LANDER_TEST_PERIOD, views), "landing_page"
    )
    return report.orderBy(desc("bounce_rate_percent"), "landing_page")


def session_landing_pages(spark: SparkSession, data: str) -> DataFrame:
    """Return the landing page of each session in the landing page test."""
    landings = build_bounce_stages(spark, data, shop.LANDER_TEST_PERIOD).landing_pages
    return landings.select(SESSION_ID, "landing_page")


def bounced_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Return the single-pageview sessions in the landing page test."""
    bounces = build_bounce_stages(spark, data, shop.LANDER_TEST_PERIOD).bounced_sessions
    return bounces.select(SESSION_ID, "landing_page", "count_of_pages_viewed")


def first_pageviews(spark: SparkSession, data: str) -> DataFrame:
    """Return the first pageview and week of each paid search session during the switchover."""
    first_views = build_bounce_stages(spark, data, SWITCHOVER_PERIOD).first_views
    return first_views.select(SESSION_ID, "min_pageview_id", "week_start")


def weekly_bounce_rate(
    spark: SparkSession, data: str, views: DataFrame | None = None
) -> DataFrame:
    """Compute the weekly bounce rate across both landing pages to show the switchover's impact."""
    report = _build_bounce_report(
        build_bounce_stages(spark, data, SWITCHOVER_PERIOD, views), "week_start"
    )
    return report.orderBy("week_start")


def weekly_bounce_by_page(spark: SparkSession, data: str) -> DataFrame:
    """Compute weekly sessions and bounce rate per tested landing page during the switchover."""
    return _build_bounce_report(
        build_bounce_stages(spark, data, SWITCHOVER_PERIOD),
        "week_start",
        "landing_page",
    )
