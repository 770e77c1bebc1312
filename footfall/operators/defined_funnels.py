"""Batch evaluation of funnels that analysts define in a table.

Rows with the same funnel name and step number form one step, which matches any of their URLs.
Steps are ordered by number, and gaps are allowed. Many sessions have identical view patterns, so
both operators first count sessions per pattern and then match only the distinct ones to funnels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_remove,
    asc_nulls_first,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    flatten,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.columns import SESSION_ID, URL, VIEW_ID
from footfall.functions.base import indicator
from footfall.functions.ratios import PERCENT, Ratio
from footfall.operators.cohorts import drop_null_session_ids
from footfall.operators.skew import broadcast_if_small, find_sessions_with_min_rows

LONG_SESSION_ROWS = 5_000

# Long sessions are aggregated in three stages, each covering about a third of the 64-bit view id.
# This limits every group in every stage to a few million items.
_BLOCK_BITS = 21

_STEP_KEY = ["funnel_name", "step_no"]


def compute_unordered_funnels(
    views: DataFrame, steps: DataFrame, ratio: Ratio = PERCENT
) -> DataFrame:
    """Compute ``reached_sessions`` and ``step_rate`` per funnel step, ignoring view order.

    The rate's denominator is ``base_sessions``: the sessions that reached the previous step or, for
    the first step, all sessions with a view.
    """
    step_urls = steps.select(URL, col(URL).alias("step_url")).distinct()
    url_sets = (
        drop_null_session_ids(views)
        .join(broadcast_if_small(step_urls), URL, "left")
        .groupBy(SESSION_ID)
        .agg(sort_array(collect_set("step_url")).alias("seen"))
        .groupBy("seen")
        .count()
    )

    # Start each funnel with a sentinel step (null number and URL) that matches every session.
    sentinels = steps.select("funnel_name")
    steps = (
        steps.select(*_STEP_KEY, URL)
        .unionByName(sentinels, allowMissingColumns=True)
        .distinct()
    )
    viewed_urls = url_sets.withColumn(
        "seen_url", explode(array_append("seen", lit(None)))
    )
    step_window = Window.partitionBy("funnel_name").orderBy(asc_nulls_first("step_no"))
    return (
        viewed_urls.join(steps, col("seen_url").eqNullSafe(col(URL)))
        .select(*_STEP_KEY, "seen", "count")
        .distinct()
        .unionByName(
            steps.select(*_STEP_KEY, lit(0).alias("count")), allowMissingColumns=True
        )
        .groupBy(*_STEP_KEY)
        .agg(F.sum("count").alias("reached_sessions"))
        .withColumn("base_sessions", lag("reached_sessions").over(step_window))
        .filter(isnotnull("step_no"))
        .select(*_STEP_KEY, "base_sessions", "reached_sessions")
        .withColumn("step_rate", ratio("reached_sessions", "base_sessions"))
    )


def compute_ordered_funnels(
    views: DataFrame, steps: DataFrame, long_session_rows: int = LONG_SESSION_ROWS
) -> DataFrame:
    """Count the sessions that completed each funnel step and all earlier steps in view id order.

    Other views may occur between steps, and a view matches at most one step per funnel. Returns
    ``reached_sessions``, and ``stopped_sessions`` for those that progressed no further.
    """
    routes = _aggregate_routes(drop_null_session_ids(views), steps, long_session_rows)
    furthest_steps = _merge_block_outcomes(
        _match_routes_to_funnels(routes, steps)
    ).select(
        "funnel_name",
        get("step_numbers", get("outcomes", 0) - 1).alias("step_no"),
        "sessions",
    )
    reverse_step_window = Window.partitionBy("funnel_name").orderBy(desc("step_no"))
    return (
        furthest_steps.union(steps.select(*_STEP_KEY, lit(0)))
        .groupBy(*_STEP_KEY)
        .agg(F.sum("sessions").alias("stopped_sessions"))
        .withColumn(
            "reached_sessions", F.sum("stopped_sessions").over(reverse_step_window)
        )
        .filter(isnotnull("step_no"))
        .select(*_STEP_KEY, "reached_sessions", "stopped_sessions")
    )


def _aggregate_routes(
    views: DataFrame, steps: DataFrame, long_session_rows: int
) -> DataFrame:
    """Count ``sessions`` per ``route``, an ordered array of the step URLs viewed.

    Long sessions are split into one route per ``block`` of view ids; short sessions have a null
    block. Sessions that share a route are represented by a single session id.
    """
    step_views = views.join(broadcast_if_small(steps), URL, "left_semi")
    block = when(col("is_long"), shiftright(VIEW_ID, _BLOCK_BITS))
    return (
        find_sessions_with_min_rows(views, long_session_rows)
        .flag(step_views, "is_long")
        .groupBy(SESSION_ID, block.alias("block"))
        .agg(sort_array(collect_set(struct(VIEW_ID, URL)))[URL].alias("route"))
        .groupBy(
            "route", "block", when(isnotnull("block"), col(SESSION_ID)).alias("owner")
        )
        .agg(F.min(SESSION_ID).alias(SESSION_ID), count("*").alias("sessions"))
    )


def _match_routes_to_funnels(routes: DataFrame, steps: DataFrame) -> DataFrame:
    """Join each route to every funnel it shares a URL with, and compute its ``outcomes``.

    ``outcomes`` is a transition table from the number of steps completed before the route to the
    number completed after it. Short sessions start at zero, so they need only the first entry.
    """
    funnels = (
        steps.groupBy(*_STEP_KEY)
        .agg(collect_set(URL).alias("urls"))
        .groupBy("funnel_name")
        .agg(sort_array(collect_list(struct("step_no", "urls"))).alias("steps"))
        .withColumn("funnel_urls", array_distinct(flatten("steps.urls")))
        .withColumn(URL, explode("funnel_urls"))
    )

    # ``rest`` is the route suffix after the last matched step, or null once a step fails to match.
    def count_completed_steps(state: Column) -> Column:
        return state["taken"] + indicator(state["rest"].isNotNull())

    def match_step(state: Column, urls: Column) -> Column:
        positions = transform(urls, lambda url: array_position(state["rest"], url))
        first_match = array_min(array_remove(positions, 0)).cast("int")
        remaining_route = F.slice(state["rest"], first_match + 1, size("route"))
        return struct(
            count_completed_steps(state).alias("taken"), remaining_route.alias("rest")
        )

    def compute_outcome(completed_steps: Column) -> Column:
        initial_state = struct(
            (completed_steps - 1).alias("taken"), col("route").alias("rest")
        )
        remaining_steps = F.slice("steps.urls", completed_steps + 1, size("steps"))
        return aggregate(
            remaining_steps, initial_state, match_step, count_completed_steps
        )

    max_prior_steps = when(isnull("block"), 0).otherwise(size("steps"))
    return (
        routes.withColumn("route_urls", array_distinct("route"))
        .withColumn(URL, explode_outer("route_urls"))
        .join(broadcast_if_small(funnels), URL)
        .filter(col(URL) == array_min(array_intersect("route_urls", "funnel_urls")))
        .withColumn("step_numbers", col("steps.step_no"))
        .withColumn(
            "outcomes", transform(sequence(lit(0), max_prior_steps), compute_outcome)
        )
    )


def _merge_block_outcomes(blocks: DataFrame) -> DataFrame:
    """Compose per-block outcomes in block order to get the outcomes of the whole session."""

    def compose_outcomes(_: Column, completed_steps: Column) -> Column:
        return aggregate(
            "parts", completed_steps, lambda acc, part: get(part["outcomes"], acc)
        )

    for parent_block in (shiftright("block", _BLOCK_BITS), lit(0)):
        blocks = (
            blocks.withColumns(
                {"part": struct("block", "outcomes"), "block": parent_block}
            )
            .groupBy("funnel_name", "step_numbers", SESSION_ID, "sessions", "block")
            .agg(sort_array(collect_list("part")).alias("parts"))
            .withColumn(
                "outcomes", transform(col("parts")[0]["outcomes"], compose_outcomes)
            )
        )
    return blocks
