"""Conversion funnel and drop-off reports."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from footfall.columns import CREATED_AT, DEVICE, SESSION_ID
from footfall.functions import measures
from footfall.functions.base import indicator
from footfall.functions.calendar import Period, truncate_to_week
from footfall.functions.ratios import FRACTION
from footfall.functions.steps import Step
from footfall.operators import defined_funnels as defined
from footfall.operators import funnels, patterns
from footfall.operators.cohorts import (
    filter_by_periods,
    prefilter_by_cohort,
    aggregate_by_session,
    session_cohort,
    deduplicate_sessions,
)
from footfall.operators.conversion import with_orders
from footfall.plans import shop
from footfall.plans.stages import FunnelStages
from footfall.sources.clickstream import Clickstream
from footfall.sources.pruning import build_pruning_filter

CHECKOUT_MONTH = Period("2012-08-05", "2012-09-05")
SHORT_FUNNEL_MONTH = Period("2014-01-01", "2014-02-01")
SHORT_FUNNEL = shop.CHECKOUT[:3]
STUDIED_PERIODS = (CHECKOUT_MONTH, SHORT_FUNNEL_MONTH, shop.LANDER_TEST_PERIOD)

_SECOND_LANDER = Step("second_lander", shop.LANDER_2)


def build_flagged_sessions(views: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return UTM tags and step flags for sessions in ``STUDIED_PERIODS`` with at least one view.

    Pass the result as ``flagged`` so the fixed funnels for those periods skip the source tables.
    """
    cohort = filter_by_periods(sessions, STUDIED_PERIODS)
    flags = funnels.build_funnel_flags(
        prefilter_by_cohort(views, cohort), (_SECOND_LANDER, *shop.CHECKOUT)
    )
    tags = cohort.select(SESSION_ID, CREATED_AT, *shop.PAID_SEARCH).distinct()
    # A shuffle hash join built on the cohort avoids sorting the flags of all other sessions.
    return tags.hint("shuffle_hash").join(flags, SESSION_ID)


def _select_step_flags(flagged: DataFrame, steps: Sequence[Step]) -> DataFrame:
    return deduplicate_sessions(flagged, *(step.flag_column for step in steps))


def build_checkout_stages(
    spark: SparkSession,
    data: str,
    period: Period = CHECKOUT_MONTH,
    flagged: DataFrame | None = None,
) -> FunnelStages:
    """Build the six-step funnel's flags and counts for paid search sessions started in a period."""
    if flagged is None:
        site = Clickstream(spark, data)
        paid_sessions = session_cohort(site.sessions, period, **shop.PAID_SEARCH)
        flags = funnels.build_funnel_flags(site.views, shop.CHECKOUT, paid_sessions)
    else:
        flags = _select_step_flags(
            session_cohort(flagged, period, **shop.PAID_SEARCH), shop.CHECKOUT
        )
    return FunnelStages(flags, funnels.funnel_counts(flags, shop.CHECKOUT))


def build_short_funnel_stages(
    spark: SparkSession,
    data: str,
    period: Period = SHORT_FUNNEL_MONTH,
    flagged: DataFrame | None = None,
) -> FunnelStages:
    """Build flags and counts for the funnel up to the cart.

    Only sessions that viewed a funnel page or the second landing page are included.
    """
    pages = (_SECOND_LANDER, *SHORT_FUNNEL)
    if flagged is None:
        site = Clickstream(spark, data)
        cohort = session_cohort(site.sessions, period)
        flags = funnels.build_funnel_flags(
            site.views, SHORT_FUNNEL, cohort, [page.url for page in pages]
        )
    else:
        viewed_any_page = greatest(*(page.flag_column for page in pages)) == 1
        flags = _select_step_flags(
            session_cohort(flagged, period).filter(viewed_any_page), SHORT_FUNNEL
        )
    return FunnelStages(flags, funnels.funnel_counts(flags, SHORT_FUNNEL))


def funnel_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count the paid search sessions in ``CHECKOUT_MONTH`` that reached each checkout step."""
    return build_checkout_stages(spark, data).counts


def funnel_clickthrough(
    spark: SparkSession, data: str, flagged: DataFrame | None = None
) -> DataFrame:
    """Return each checkout step's click-through rate as a percentage of the previous step."""
    counts = build_checkout_stages(spark, data, flagged=flagged).counts
    rates = funnels.with_funnel_rates(counts, shop.CHECKOUT)
    return rates.select(*(step.rate_column for step in shop.CHECKOUT))


def session_funnel_flags(
    spark: SparkSession, data: str, flagged: DataFrame | None = None
) -> DataFrame:
    """Return checkout step flags for each paid search session in the landing page test."""
    flags = build_checkout_stages(spark, data, shop.LANDER_TEST_PERIOD, flagged).flags
    return flags.withColumnRenamed("products_made_it", "product_made_it")


def short_funnel_counts(
    spark: SparkSession, data: str, counts: DataFrame | None = None
) -> DataFrame:
    """Count one month's sessions that reached the product list, main product and cart pages."""
    if counts is None:
        counts = build_short_funnel_stages(spark, data).counts
    return counts.withColumnRenamed("total_sessions", "sessions")


def short_funnel_rates(
    spark: SparkSession, data: str, counts: DataFrame | None = None
) -> DataFrame:
    """Return the session count and rate for each funnel step up to the cart."""
    if counts is None:
        counts = build_short_funnel_stages(spark, data).counts
    rates = funnels.with_funnel_rates(counts, SHORT_FUNNEL, FRACTION)
    step_columns = [
        name for step in SHORT_FUNNEL for name in (step.count_column, step.rate_column)
    ]
    return rates.select(col("total_sessions").alias("sessions"), *step_columns)


def funnel_by_landing_page(spark: SparkSession, data: str) -> DataFrame:
    """Compute the checkout funnel, plus a final order step, for each landing page variant."""
    site = Clickstream(spark, data)
    paid_sessions = session_cohort(
        site.sessions, shop.LANDER_TEST_PERIOD, **shop.PAID_SEARCH
    )
    site = site.where_session(
        build_pruning_filter(paid_sessions.select(SESSION_ID), site.views)
    )
    test_sessions = aggregate_by_session(
        site.views,
        measures.landing_page(),
        *measures.step_flags(shop.CHECKOUT),
        cohort=paid_sessions
    ).filter(col("landing_page").isin(*shop.LANDER_TEST_PAGES))
    has_order = indicator(col("order_count") > 0)
    step_metrics = funnels.compute_funnel_step_metrics(
        with_orders(test_sessions, site.orders).withColumn("ordered", has_order),
        [*(step.flag_column for step in shop.CHECKOUT), "ordered"],
        by=["landing_page"],
    )
    return step_metrics.withColumnRenamed("step_rate", "step_rate_percent")


def weekly_funnel_dropoff(spark: SparkSession, data: str) -> DataFrame:
    """Compute funnel drop-off by week and device, treating both billing pages as one step."""
    site = Clickstream(spark, data)
    steps = [
        (
            replace(step, alternatives=(shop.BILLING_2,))
            if step.url == shop.BILLING
            else step
        )
        for step in shop.CHECKOUT
    ]
    group_columns = [truncate_to_week(CREATED_AT).alias("week_start"), DEVICE]
    dropoff = funnels.compute_funnel_dropoff(
        site.views, site.sessions, steps, group_columns
    )
    return dropoff.withColumnRenamed("share", "share_percent")


def funnel_step_times(spark: SparkSession, data: str) -> DataFrame:
    """Return typical and tail durations between consecutive checkout steps by device."""
    site = Clickstream(spark, data)
    return funnels.compute_step_durations(
        site.views, site.sessions, shop.CHECKOUT, by=[DEVICE]
    )


def defined_funnels(spark: SparkSession, data: str) -> DataFrame:
    """Return session counts and step rates for each configured funnel, ignoring step order."""
    site = Clickstream(spark, data)
    step_metrics = defined.compute_unordered_funnels(site.views, site.funnel_steps)
    return step_metrics.withColumnRenamed("step_rate", "step_rate_percent")


def ordered_funnels(spark: SparkSession, data: str) -> DataFrame:
    """Count sessions that reached each configured funnel's steps in order, without skipping any."""
    site = Clickstream(spark, data)
    return defined.compute_ordered_funnels(site.views, site.funnel_steps)


def frequent_page_sequences(spark: SparkSession, data: str) -> DataFrame:
    """Mine page sequences that occur in at least 1% of sessions and count their buyers."""
    site = Clickstream(spark, data)
    return patterns.mine_frequent_sequences(site.views, site.orders)
