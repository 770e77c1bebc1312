"""Reports on navigation paths and each page's contribution to orders."""

from pyspark.sql import DataFrame, SparkSession

from footfall.models.markov import PageMarkovChain
from footfall.operators import audiences, navigation
from footfall.operators.visits import sessionize_views
from footfall.plans import shop
from footfall.sources.clickstream import Clickstream

TOP_PATHS = 100
REMOVED_PAGES = 10


def page_transitions(spark: SparkSession, data: str) -> DataFrame:
    """Return the count and share of each page-to-page transition, including session exits."""
    return navigation.with_transition_share(
        navigation.count_page_transitions(Clickstream(spark, data).views)
    )


def page_exits_and_dwell(spark: SparkSession, data: str) -> DataFrame:
    """Return each URL's exit rate and the dwell time of its non-exit views."""
    return navigation.compute_exit_and_dwell_metrics(Clickstream(spark, data).views)


def session_visits(spark: SparkSession, data: str) -> DataFrame:
    """Split all historical sessions into visits at inactivity gaps of over 30 minutes."""
    return sessionize_views(Clickstream(spark, data).views)


def top_paths(spark: SparkSession, data: str) -> DataFrame:
    """Return the 100 most common entry-to-exit paths with their converting session counts."""
    site = Clickstream(spark, data)
    return navigation.get_top_routes(site.views, site.orders, TOP_PATHS)


def page_value(spark: SparkSession, data: str) -> DataFrame:
    """Compute the revenue per session generated after a view of each URL."""
    site = Clickstream(spark, data)
    return navigation.compute_page_value(site.views, site.orders)


def page_order_chance(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the probability of reaching the thank-you page from each URL by any path."""
    probabilities = PageMarkovChain(Clickstream(spark, data).views).goal_chance(
        shop.THANK_YOU
    )
    return probabilities.withColumnRenamed("chance", "order_chance")


def page_removal_effect(spark: SparkSession, data: str) -> DataFrame:
    """Estimate a new visitor's order probability with and without each of the ten busiest pages."""
    return PageMarkovChain(Clickstream(spark, data).views).removal_effect(
        shop.THANK_YOU, REMOVED_PAGES
    )


def page_importance(spark: SparkSession, data: str) -> DataFrame:
    """Compute each URL's PageRank over the page transition graph."""
    return PageMarkovChain(Clickstream(spark, data).views).importance()


def related_pages(spark: SparkSession, data: str) -> DataFrame:
    """Return each URL's top ten related pages by audience overlap, as link candidates."""
    return audiences.related_pages(Clickstream(spark, data).views)
