"""Traffic and conversion reports by channel and device.

A report's optional last argument is a precomputed intermediate DataFrame. If provided, ``sessions``
must include every session in ``ANALYSIS_PERIODS``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.columns import CAMPAIGN, CONTENT, DEVICE, REFERRER, SOURCE
from footfall.functions.calendar import ALL_TIME, Period, month_label, sunday_of
from footfall.functions.ratios import Ratio
from footfall.operators import channels, traffic
from footfall.operators.cohorts import prefilter_by_cohort, session_cohort
from footfall.operators.conversion import compute_bid_adjustments, compute_conversion
from footfall.plans import shop
from footfall.sources.clickstream import Clickstream

# Ads on the second search engine launched on 2012-08-22. Each analysis uses its own date range.
ENGINE_COMPARISON_PERIOD = Period("2012-08-22", "2012-11-29", closed="neither")
DEVICE_COMPARISON_PERIOD = Period("2012-08-22", "2012-11-30", closed="neither")
BID_REVIEW_PERIOD = Period("2012-08-22", "2012-09-18")
BID_HISTORY_PERIOD = Period.before("2012-11-04")
SOURCE_REVIEW_PERIOD = Period.before("2012-12-23")
ANALYSIS_PERIODS = (
    ENGINE_COMPARISON_PERIOD,
    DEVICE_COMPARISON_PERIOD,
    BID_REVIEW_PERIOD,
    BID_HISTORY_PERIOD,
    SOURCE_REVIEW_PERIOD,
)


def _sessions(
    spark: SparkSession, data: str, precomputed: DataFrame | None
) -> DataFrame:
    return Clickstream(spark, data).sessions if precomputed is None else precomputed


def _filter_nonbrand_sessions(sessions: DataFrame, period: Period) -> DataFrame:
    return session_cohort(sessions, period, utm_campaign=shop.NONBRAND)


def _get_bid_review_inputs(
    sessions: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    cohort = _filter_nonbrand_sessions(sessions, BID_REVIEW_PERIOD)
    return cohort, prefilter_by_cohort(orders, cohort)


def _compute_weekly_nonbrand_trend(
    sessions: DataFrame, period: Period, **segments: Column
) -> DataFrame:
    trend = traffic.compute_segment_trend(
        _filter_nonbrand_sessions(sessions, period), sunday_of, segments
    )
    return trend.withColumnRenamed("first_date", "week_start_date")


def ad_content_conversion(spark: SparkSession, data: str) -> DataFrame:
    """Compute sessions, orders and conversion rate per ad creative, fewest sessions first."""
    site = Clickstream(spark, data)
    return (
        compute_conversion(site.sessions, site.orders, [CONTENT])
        .withColumnsRenamed({"order_count": "ords", "cvr": "conversion_rate"})
        .select(CONTENT, "sessions", "ords", "conversion_rate")
        .orderBy("sessions", CONTENT)
    )


def weekly_source_sessions(
    spark: SparkSession, data: str, sessions: DataFrame | None = None
) -> DataFrame:
    """Count weekly nonbrand sessions per search engine after ads launched on both."""
    return _compute_weekly_nonbrand_trend(
        _sessions(spark, data, sessions),
        ENGINE_COMPARISON_PERIOD,
        gsearch=col(SOURCE) == shop.GSEARCH,
        bsearch=col(SOURCE) == shop.BSEARCH,
    )


def weekly_device_source_sessions(
    spark: SparkSession, data: str, sessions: DataFrame | None = None
) -> DataFrame:
    """Count weekly nonbrand sessions per search engine and device to show bid change impact."""

    def matches_segment(source: str, device: str) -> Column:
        return (col(SOURCE) == source) & (col(DEVICE) == device)

    return _compute_weekly_nonbrand_trend(
        _sessions(spark, data, sessions),
        BID_HISTORY_PERIOD,
        gm_session=matches_segment(shop.GSEARCH, shop.MOBILE),
        bm_session=matches_segment(shop.BSEARCH, shop.MOBILE),
        bd_session=matches_segment(shop.BSEARCH, shop.DESKTOP),
        gd_session=matches_segment(shop.GSEARCH, shop.DESKTOP),
    )


def mobile_share(
    spark: SparkSession, data: str, sessions: DataFrame | None = None
) -> DataFrame:
    """Compute the mobile fraction of nonbrand sessions per source."""
    sessions = _filter_nonbrand_sessions(
        _sessions(spark, data, sessions), DEVICE_COMPARISON_PERIOD
    )
    shares = traffic.compute_segment_share(
        sessions, [SOURCE], col(DEVICE) == shop.MOBILE
    )
    return shares.withColumnsRenamed(
        {"sessions": "web", "segment_sessions": "mobile_session", "share": "pct_mobile"}
    )


def compute_bid_totals(
    spark: SparkSession, data: str, sessions: DataFrame | None = None
) -> DataFrame:
    """Compute conversion per device and source, used as ``totals`` by both bid review reports."""
    inputs = _get_bid_review_inputs(
        _sessions(spark, data, sessions), Clickstream(spark, data).orders
    )
    return compute_conversion(*inputs, [DEVICE, SOURCE])


def device_source_cvr(
    spark: SparkSession, data: str, totals: DataFrame | None = None
) -> DataFrame:
    """Compute orders per nonbrand session by device and source, to inform bidding."""
    rates = compute_bid_totals(spark, data) if totals is None else totals
    return rates.select(DEVICE, SOURCE, "order_count", "sessions", "cvr")


def device_source_buyer_rate(
    spark: SparkSession, data: str, totals: DataFrame | None = None
) -> DataFrame:
    """Like ``device_source_cvr``, but count each converting session only once."""
    rates = compute_bid_totals(spark, data) if totals is None else totals
    rates = rates.withColumn("cvr", Ratio(places=5)("buying_sessions", "sessions"))
    buyer_count = col("buying_sessions").alias("order_count")
    return rates.select(DEVICE, SOURCE, buyer_count, "sessions", "cvr")


def ad_bid_factors(spark: SparkSession, data: str) -> DataFrame:
    """Compute bid adjustments per nonbrand ad and device, based on converting sessions."""
    site = Clickstream(spark, data)
    nonbrand_sessions = _filter_nonbrand_sessions(site.sessions, ALL_TIME)
    return compute_bid_adjustments(
        nonbrand_sessions, site.orders, [SOURCE, CONTENT, DEVICE]
    )


def get_reviewed_sources(sessions: DataFrame) -> DataFrame:
    """Return the ``sources`` input shared by ``traffic_sources`` and ``channel_groups``."""
    return traffic.get_distinct_traffic_sources(
        session_cohort(sessions, SOURCE_REVIEW_PERIOD)
    )


def traffic_sources(
    spark: SparkSession, data: str, sources: DataFrame | None = None
) -> DataFrame:
    """Return the distinct source, campaign and referrer combinations in the review period."""
    return (
        get_reviewed_sources(Clickstream(spark, data).sessions)
        if sources is None
        else sources
    )


def channel_groups(
    spark: SparkSession, data: str, sources: DataFrame | None = None
) -> DataFrame:
    """Map each combination in ``traffic_sources`` to its standard channel group, if any."""
    sources = traffic_sources(spark, data, sources)
    classified = channels.classify_channel(sources, shop.CHANNEL_RULES)
    return classified.select("channel_group", SOURCE, CAMPAIGN, REFERRER)


def session_channels(spark: SparkSession, data: str) -> DataFrame:
    """Assign a channel to each session using the configured channel rules."""
    site = Clickstream(spark, data)
    return channels.assign_channels(site.sessions, site.channel_rules)


def referrer_hosts(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate untagged sessions and their orders by referrer host to inform new channel rules."""
    site = Clickstream(spark, data)
    return traffic.aggregate_by_referrer_host(
        session_cohort(site.sessions, utm_source=None), site.orders
    )


def monthly_channel_mix(spark: SparkSession, data: str) -> DataFrame:
    """Compute monthly share and growth per standard channel to show reliance on paid traffic."""
    site = Clickstream(spark, data)
    return channels.channel_mix(site.sessions, site.orders, shop.CHANNEL_RULES).select(
        month_label("period").alias("years_months"),
        "channel_group",
        "sessions",
        "order_count",
        "session_share",
        "growth",
    )
