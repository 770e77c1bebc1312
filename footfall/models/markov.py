"""A Markov chain model of site navigation, using observed page transition frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, least, lit, when

from footfall.columns import URL
from footfall.models import linear_system
from footfall.operators.landing import count_sessions_by_landing_page, landing_pages
from footfall.operators.lookup import lookup
from footfall.operators.navigation import count_page_transitions, filter_valid_views
from footfall.sources.scratch import create_literal_table, materialise

# A page with at least this share of all views is a hub, so there are at most 1,000 hubs.
HUB_MIN_SHARE = 0.001


class PageMarkovChain:
    """A Markov chain over pages. Transition counts are materialised once and reused by queries."""

    def __init__(self, views: DataFrame, busy_share: float = HUB_MIN_SHARE) -> None:
        self._views = views
        transitions = materialise(
            count_page_transitions(views).toDF("node", "neighbour", "moves"), "moves"
        )
        pages = transitions.groupBy("node").agg(
            F.sum("moves").alias("view_count"),
            F.sum(when(isnotnull("neighbour"), col("moves"))).alias("moves_on"),
        )
        is_hub = (
            col("view_count") >= transitions.agg(F.sum("moves")).scalar() * busy_share
        )
        self._pages = materialise(pages.withColumn("busy", is_hub), "pages")
        self._moves = lookup(
            transitions.dropna(), self._pages, "node", spread="neighbour"
        )

    def goal_chance(self, goal_url: str) -> DataFrame:
        """Return each URL's ``view_count`` and ``chance`` of reaching the goal before exiting."""
        probabilities = self._chances(goal_url, removed=[]).join(self._pages, "node")
        return probabilities.select(col("node").alias(URL), "view_count", "chance")

    def removal_effect(self, goal_url: str, top_n: int) -> DataFrame:
        """Compute the removal effect of the ``top_n`` most viewed pages, excluding the goal.

        ``base_chance`` is a new visitor's probability of reaching the goal, and ``chance_without``
        is that probability with the page removed. Transitions to a removed page count as exits.
        """
        non_goal = self._pages.filter(col("node") != goal_url)
        top_urls = [
            row.node for row in non_goal.orderBy(desc("view_count"), "node").take(top_n)
        ]
        landings = count_sessions_by_landing_page(
            landing_pages(filter_valid_views(self._views))
        )
        prob_by_system = dict(
            self._chances(goal_url, removed=top_urls)
            .join(landings, col("node") == col("landing_page"))
            .groupBy("system")
            .agg(F.sum(col("sessions") * col("chance")) / F.sum("sessions"))
            .collect()
        )
        effects = [
            (url, prob_by_system[0], min(prob_by_system[0], prob_by_system[system]))
            for system, url in enumerate(top_urls, start=1)
        ]
        schema = f"{URL} string, base_chance double, chance_without double"
        return create_literal_table(self._views.sparkSession, effects, schema)

    def importance(self, damping: float = 0.85) -> DataFrame:
        """Return each URL's PageRank, weighted by transition counts, as ``importance``.

        Teleportation is uniform across pages, including from dangling nodes, so it only affects the
        scale of the solution. The final ranks are normalised to sum to 1.
        """
        if not 0 <= damping < 1:
            raise ValueError("damping must be at least 0 and less than 1")
        terms = self._moves.select(
            col("neighbour").alias("node"),
            col("node").alias("neighbour"),
            (damping * col("moves") / col("moves_on")).alias("weight"),
        )
        ranks = linear_system.solve(self._pages.withColumn("constant", lit(1.0)), terms)
        importance = col("value") / ranks.agg(F.sum("value")).scalar()
        return ranks.select(col("node").alias(URL), importance.alias("importance"))

    def _chances(self, goal_url: str, removed: Sequence[str]) -> DataFrame:
        """Compute each page's probability of reaching the goal, as ``chance``.

        System 0 is the full site, and each later system excludes one page in ``removed``.
        """
        is_goal = col("node") == goal_url
        unknowns = self._pages.withColumns(
            {
                "constant": is_goal.cast("double"),
                "busy": col("busy") | col("node").isin(*removed),
            }
        )
        transition_prob = col("moves") / col("view_count")
        terms = self._moves.filter(~is_goal).withColumn("weight", transition_prob)
        values = linear_system.solve(unknowns, terms, [[], *([url] for url in removed)])
        return values.withColumn("chance", least("value", lit(1.0)))
