"""Conversion metrics. Orders are attributed to their session regardless of order time."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping_id

from footfall.columns import CREATED_AT, ORDER_ID, PRICE, SESSION_ID
from footfall.functions.base import ColumnOrName, total
from footfall.functions.ratios import FRACTION, Ratio
from footfall.operators.cohorts import deduplicate_sessions, drop_null_session_ids
from footfall.sources.scratch import materialise

TOTALS = ("sessions", "buying_sessions", "order_count", "revenue_cents")


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Drop orders with a null session id and deduplicate by order id."""
    return drop_null_session_ids(orders).dropDuplicates([ORDER_ID])


def order_totals(orders: DataFrame, by: Sequence[str] = (SESSION_ID,)) -> DataFrame:
    """Compute ``order_count``, ``priced_orders`` and ``revenue_cents`` per session or group."""
    return (
        deduplicate_orders(orders)
        .groupBy(*by)
        .agg(
            count("*").alias("order_count"),
            count(PRICE).alias("priced_orders"),
            total(PRICE).alias("revenue_cents"),
        )
    )


def with_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``order_count`` and ``revenue_cents`` (default 0) to a table with one row per session."""
    joined = sessions.join(
        order_totals(orders).drop("priced_orders"), SESSION_ID, "left"
    )
    return joined.fillna({"order_count": 0, "revenue_cents": 0})


def build_session_aggregates() -> list[Column]:
    """Build the aggregate expressions named in ``TOTALS`` for the output of ``with_orders``."""
    return [
        count("*").alias("sessions"),
        count_if(col("order_count") > 0).alias("buying_sessions"),
        total("order_count").alias("order_count"),
        total("revenue_cents").alias("revenue_cents"),
    ]


def compute_conversion(
    sessions: DataFrame,
    orders: DataFrame,
    by: Sequence[ColumnOrName],
    measure: Literal["order_count", "buying_sessions"] = "order_count",
    ratio: Ratio = FRACTION,
) -> DataFrame:
    """Compute the ``TOTALS`` and ``cvr`` (``measure`` per session) for each group of sessions.

    Groups without orders are retained, and null keys form their own group.
    """
    unique_sessions = deduplicate_sessions(sessions, *by)
    return (
        with_orders(unique_sessions, orders)
        .groupBy(*unique_sessions.columns[1:])
        .agg(*build_session_aggregates())
        .withColumn("cvr", ratio(measure, "sessions"))
    )


def compute_conversion_trend(
    sessions: DataFrame,
    orders: DataFrame,
    period_fn: Callable[[ColumnOrName], Column],
    by: Sequence[ColumnOrName] = (),
    ratio: Ratio = FRACTION,
) -> DataFrame:
    """Compute conversion per calendar ``period`` of session start. Empty periods are omitted."""
    return compute_conversion(
        sessions, orders, [period_fn(CREATED_AT).alias("period"), *by], ratio=ratio
    )


def compute_landing_conversion(
    landings: DataFrame,
    orders: DataFrame,
    by: Sequence[str] = (),
    ratio: Ratio = FRACTION,
) -> DataFrame:
    """Compute conversion per group and landing page, with ``bounced_sessions`` if available."""
    bounce_aggregates = [count_if("bounced").alias("bounced_sessions")]
    return (
        with_orders(landings, orders)
        .groupBy(*by, "landing_page")
        .agg(
            *build_session_aggregates(),
            *(bounce_aggregates if "bounced" in landings.columns else []),
        )
        .withColumn("cvr", ratio("order_count", "sessions"))
    )


def roll_up_conversion(
    totals: DataFrame, by: Sequence[str], ratio: Ratio = FRACTION
) -> DataFrame:
    """Roll up the output of ``compute_conversion`` to a subset of its grouping keys."""
    sums = totals.groupBy(*by).agg(*(F.sum(name).alias(name) for name in TOTALS))
    return sums.withColumn("cvr", ratio("order_count", "sessions"))


def compute_conversion_cube(
    sessions: DataFrame,
    orders: DataFrame,
    by: Sequence[ColumnOrName],
    ratio: Ratio = FRACTION,
) -> DataFrame:
    """Compute conversion for every subset of the keys; ``rolled_up`` is a bitmask of omitted keys.

    The cube runs on pre-aggregated groups to avoid replicating sessions for each grouping set.
    """
    base_totals = compute_conversion(sessions, orders, by)
    return (
        base_totals.cube(*base_totals.columns[: len(by)])
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in TOTALS),
        )
        .withColumn("cvr", ratio("order_count", "sessions"))
    )


def compute_bid_adjustments(
    sessions: DataFrame,
    orders: DataFrame,
    by: Sequence[str],
    prior_buyers: float = 20.0,
) -> DataFrame:
    """Compute each group's ``bid_factor``: its buying session rate relative to the overall rate.

    The factor is observed over expected buyers, smoothed by adding ``prior_buyers`` to both, so
    groups with little data stay near 1. If there are no buyers at all, every factor is 1.
    """
    groups = compute_conversion(sessions, orders, by).select(
        *by, "sessions", "buying_sessions"
    )
    groups = materialise(groups, "bid-groups")
    overall_rate = groups.agg(F.sum("buying_sessions") / F.sum("sessions")).scalar()
    factor = (col("buying_sessions") + prior_buyers) / (
        col("expected_buyers") + prior_buyers
    )
    expected = groups.withColumn("expected_buyers", col("sessions") * overall_rate)
    return expected.withColumn("bid_factor", factor)
