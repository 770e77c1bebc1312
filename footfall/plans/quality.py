"""Data quality reports for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import quality
from footfall.plans import shop
from footfall.sources.clickstream import Clickstream


def clickstream_audit(spark: SparkSession, data: str) -> DataFrame:
    """Count violations of each of the seven data quality rules that the reports rely on."""
    site = Clickstream(spark, data)
    return quality.run_quality_checks(
        site.sessions, site.views, site.orders, [shop.MOBILE, shop.DESKTOP]
    )


def order_tracking_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Find sessions with a thank-you page view but no order, or vice versa."""
    site = Clickstream(spark, data)
    return quality.find_tracking_gaps(site.views, site.orders, shop.THANK_YOU)


def crawler_sessions(spark: SparkSession, data: str) -> DataFrame:
    """Detect likely crawlers: sessions that reach 20 views in a minute or 200 in total."""
    return quality.detect_crawler_sessions(Clickstream(spark, data).views)


def crawler_impact(spark: SparkSession, data: str) -> DataFrame:
    """Measure how much of each page's view count comes from ``crawler_sessions``."""
    views = Clickstream(spark, data).views
    return quality.compute_crawler_impact(views, quality.detect_crawler_sessions(views))


def misspelt_checkout_steps(spark: SparkSession, data: str) -> DataFrame:
    """Count the sessions missed at each checkout step because of URL spelling variants."""
    return quality.count_step_url_mismatches(
        Clickstream(spark, data).views, shop.CHECKOUT
    )
