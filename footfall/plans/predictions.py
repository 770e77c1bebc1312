"""Predictive models of visitor behaviour and traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.columns import CAMPAIGN, DEVICE, SESSION_ID, SOURCE
from footfall.models import forecast, logistic, propensity, segments
from footfall.operators.cohorts import deduplicate_sessions
from footfall.operators.landing import landing_pages
from footfall.plans import shop
from footfall.sources.clickstream import Clickstream

TRAINING_END = "2013-10-01"
FORECAST_START = "2014-02-03"


def order_propensity(spark: SparkSession, data: str) -> DataFrame:
    """Predict each recent session's order probability at landing time, to inform bidding."""
    site = Clickstream(spark, data)
    return propensity.order_propensity(
        site.sessions, site.views, site.orders, TRAINING_END
    )


def cart_abandonment_risk(spark: SparkSession, data: str) -> DataFrame:
    """Predict each recent session's abandonment probability as of its first cart view."""
    site = Clickstream(spark, data)
    return propensity.abandonment_risk(
        site.sessions, site.views, site.orders, shop.CART, TRAINING_END
    )


def bounce_drivers(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each landing page's adjusted bounce odds ratio relative to the home page."""
    site = Clickstream(spark, data)
    landings = landing_pages(site.views, urls=[shop.HOME, shop.LANDER_1, shop.LANDER_2])
    sessions = landings.join(
        deduplicate_sessions(site.sessions, DEVICE, CAMPAIGN, SOURCE), SESSION_ID
    )
    features = {
        "lander_1": col("landing_page") == shop.LANDER_1,
        "lander_2": col("landing_page") == shop.LANDER_2,
        "mobile": col(DEVICE) == shop.MOBILE,
        "nonbrand": col(CAMPAIGN) == shop.NONBRAND,
        "brand": col(CAMPAIGN) == shop.BRAND,
        "bsearch": col(SOURCE) == shop.BSEARCH,
    }
    odds_ratios = logistic.odds_ratios(sessions, col("bounced"), features)
    return odds_ratios.withColumnRenamed("row_count", "sessions")


def session_segments(spark: SparkSession, data: str) -> DataFrame:
    """Assign each session to one of five segments by depth, duration and checkout progress."""
    return segments.session_segments(Clickstream(spark, data).views, shop.CHECKOUT)


def traffic_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Return a four-week forecast of daily sessions by source, alongside the actuals."""
    return forecast.forecast_sessions(
        Clickstream(spark, data).sessions, [SOURCE], FORECAST_START
    )
