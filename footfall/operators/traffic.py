"""Traffic volume and traffic source aggregations."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_if,
    isnotnull,
    shiftright,
    size,
    to_date,
)

from footfall.columns import (
    CAMPAIGN,
    CREATED_AT,
    REFERRER,
    SESSION_ID,
    SOURCE,
    URL,
    VIEW_ID,
)
from footfall.functions.base import ColumnOrName
from footfall.functions.ratios import FRACTION, Ratio
from footfall.functions.urls import extract_host
from footfall.operators.cohorts import deduplicate_sessions, drop_null_session_ids
from footfall.operators.conversion import compute_conversion

_BLOCK_BITS = 16


def count_views_by_url(views: DataFrame) -> DataFrame:
    """Count distinct views per URL as ``view_count``."""
    return _count_views(views, URL, "view_count")


def session_depth(views: DataFrame) -> DataFrame:
    """Compute ``page_count`` for each session with at least one view."""
    return _count_views(drop_null_session_ids(views), SESSION_ID, "page_count")


def _count_views(views: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Count distinct views per key, pre-aggregating by blocks of view ids.

    Nearby ids are shuffled as one set instead of one row each. Blocks bound the size of each set
    and spread a hot key across many tasks.
    """
    return (
        views.groupBy(shiftright(VIEW_ID, _BLOCK_BITS), key_col)
        .agg(size(collect_set(VIEW_ID)).alias(output_col))
        .groupBy(key_col)
        .agg(F.sum(output_col).alias(output_col))
    )


def compute_segment_trend(
    sessions: DataFrame,
    period_fn: Callable[[ColumnOrName], Column],
    segments: Mapping[str, Column],
) -> DataFrame:
    """Count ``total_sessions`` per calendar period, with an extra count column for each segment.

    Each period is labeled by ``first_date``, its earliest date with a session.
    """
    segment_flags = [condition.alias(name) for name, condition in segments.items()]
    return (
        deduplicate_sessions(sessions, to_date(CREATED_AT).alias("day"), *segment_flags)
        .groupBy(period_fn("day").alias("period"))
        .agg(
            F.min("day").alias("first_date"),
            count("*").alias("total_sessions"),
            *(count_if(name).alias(name) for name in segments),
        )
        .drop("period")
    )


def compute_segment_share(
    sessions: DataFrame,
    group_cols: Sequence[str],
    condition: Column,
    ratio: Ratio = FRACTION,
) -> DataFrame:
    """Compute ``sessions``, the matching ``segment_sessions`` and their ``share`` per group."""
    return (
        deduplicate_sessions(sessions, *group_cols, condition.alias("in_segment"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("sessions"),
            count_if("in_segment").alias("segment_sessions"),
        )
        .withColumn("share", ratio("segment_sessions", "sessions"))
    )


def get_distinct_traffic_sources(
    sessions: DataFrame, columns: Sequence[str] = (SOURCE, CAMPAIGN, REFERRER)
) -> DataFrame:
    """Return the distinct combinations of the traffic source columns."""
    return sessions.select(*columns).distinct()


def aggregate_by_referrer_host(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate ``sessions``, distinct ``referrers`` and ``order_count`` by referrer host.

    Sessions are pre-aggregated by referrer, so each distinct referrer is parsed only once.
    """
    return (
        compute_conversion(sessions.filter(isnotnull(REFERRER)), orders, [REFERRER])
        .groupBy(extract_host(REFERRER).alias("referrer_host"))
        .agg(
            F.sum("sessions").alias("sessions"),
            count("*").alias("referrers"),
            F.sum("order_count").alias("order_count"),
        )
    )
