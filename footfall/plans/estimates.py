"""Fast approximate reports over the full history."""

from pyspark.sql import DataFrame, SparkSession

from footfall.columns import SOURCE
from footfall.operators import sketches
from footfall.plans import shop
from footfall.sources.clickstream import Clickstream

HEAVY_HITTER_MIN_SHARE = 0.002


def approx_monthly_funnel(spark: SparkSession, data: str) -> DataFrame:
    """Estimate monthly sessions at each checkout step without shuffling by session."""
    return sketches.estimate_monthly_funnel(
        Clickstream(spark, data).views, shop.CHECKOUT
    )


def approx_session_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate p50, p90 and p99 of session depth and duration per source."""
    site = Clickstream(spark, data)
    return sketches.estimate_session_quantiles(site.sessions, site.views, [SOURCE])


def approx_heavy_pages(spark: SparkSession, data: str) -> DataFrame:
    """Find heavy-hitter URLs with at least 0.2% of raw traffic, without counting the long tail."""
    return sketches.find_heavy_hitter_pages(
        Clickstream(spark, data).views, HEAVY_HITTER_MIN_SHARE
    )
