"""Pageview, landing page and site search reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, lit

from footfall.columns import CREATED_AT, SESSION_ID, SOURCE, URL
from footfall.functions.calendar import Period, month_label, month_of
from footfall.operators import landing, traffic
from footfall.operators.cohorts import session_cohort, deduplicate_sessions
from footfall.operators.conversion import compute_landing_conversion
from footfall.operators.ranking import get_top_n_per_group
from footfall.operators.search import compute_search_outcomes
from footfall.plans import shop
from footfall.sources.clickstream import Clickstream

ANALYSIS_MONTH = Period("2014-01-01", "2014-02-01")
SCORECARD_PAGES = 5


def top_pages(spark: SparkSession, data: str) -> DataFrame:
    """Count views per URL, sorted by view count descending."""
    view_counts = traffic.count_views_by_url(Clickstream(spark, data).views)
    return view_counts.withColumnRenamed("view_count", "pvc").orderBy(desc("pvc"), URL)


def session_depth(spark: SparkSession, data: str) -> DataFrame:
    """Count views per session, sorted by view count ascending."""
    depths = traffic.session_depth(Clickstream(spark, data).views)
    # Half of all sessions have one view. Including the id in the sort key avoids partition skew.
    return depths.withColumnRenamed("page_count", "pvc").orderBy("pvc", SESSION_ID)


def landing_by_time(spark: SparkSession, data: str) -> DataFrame:
    """Return each session's earliest views by timestamp, to cross-check id-based landing pages."""
    return landing.get_landing_pages_by_time(Clickstream(spark, data).views)


def compute_entry_page_totals(views: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute bounce ``totals`` for both entry page reports, in and outside the analysis month."""
    month_sessions = deduplicate_sessions(session_cohort(sessions, ANALYSIS_MONTH))
    month_sessions = month_sessions.withColumn("in_study_month", lit(True))
    landings = landing.landing_pages(views).join(month_sessions, SESSION_ID, "left")
    return landing.bounce_rate(landings, ["in_study_month", "landing_page"])


def top_entry_pages(
    spark: SparkSession, data: str, totals: DataFrame | None = None
) -> DataFrame:
    """Count sessions per landing page."""
    if totals is None:
        entries = landing.count_sessions_by_landing_page(
            landing.landing_pages(Clickstream(spark, data).views)
        )
    else:
        entries = landing.count_sessions_by_landing_page(totals, weight="sessions")
    return entries.select(col("sessions").alias("hit_count"), "landing_page")


def entry_bounce_rate(
    spark: SparkSession, data: str, totals: DataFrame | None = None
) -> DataFrame:
    """Compute bounce rate per landing page for all analysis month traffic, most sessions first."""
    if totals is None:
        site = Clickstream(spark, data)
        landings = landing.landing_pages(
            site.views, session_cohort(site.sessions, ANALYSIS_MONTH)
        )
        rates = landing.bounce_rate(landings, ["landing_page"])
    else:
        rates = totals.filter("in_study_month").drop("in_study_month")
    return rates.orderBy(desc("sessions"), "landing_page")


def landing_scorecard(spark: SparkSession, data: str) -> DataFrame:
    """Report bounces, orders and revenue for the top five landing pages per month and source.

    Pages are ranked by session count.
    """
    site = Clickstream(spark, data)
    session_dims = deduplicate_sessions(
        site.sessions, month_of(CREATED_AT).alias("month"), SOURCE
    )
    landings = landing.landing_pages(site.views).filter(isnotnull("landing_page"))
    metrics = compute_landing_conversion(
        landings.join(session_dims, SESSION_ID), site.orders, ["month", SOURCE]
    )
    sort_cols = [desc("sessions"), "landing_page"]
    return get_top_n_per_group(
        metrics, ["month", SOURCE], sort_cols, SCORECARD_PAGES
    ).select(
        month_label("month").alias("years_months"),
        SOURCE,
        "rank_no",
        "landing_page",
        "sessions",
        "bounced_sessions",
        "order_count",
        "revenue_cents",
    )


def site_search_terms(spark: SparkSession, data: str) -> DataFrame:
    """Report site search terms and how often each leads to an exit, a refinement or an order."""
    site = Clickstream(spark, data)
    return compute_search_outcomes(site.views, site.orders, shop.SEARCH_PREFIX)
