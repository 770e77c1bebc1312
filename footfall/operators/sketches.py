"""Approximate aggregations using mergeable sketches, to avoid the shuffle cost of exact counts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    to_date,
    when,
)

from footfall.columns import CREATED_AT, SESSION_ID, URL
from footfall.functions import measures
from footfall.functions.calendar import month_label, month_of
from footfall.functions.steps import Step
from footfall.operators.cohorts import (
    aggregate_by_session,
    deduplicate_sessions,
    drop_null_session_ids,
)
from footfall.operators.navigation import filter_valid_views

# HyperLogLog with 2**14 registers takes at most 16 KiB and has a standard error of about 0.8%.
PRECISION = 14

# Table-wide sketches are merged in two stages so that no single task receives every partial sketch.
_MERGE_TASKS = 1_024


def build_daily_reach_sketches(
    views: DataFrame, precision: int = PRECISION
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of distinct sessions per URL and ``view_date``."""
    return (
        filter_valid_views(views)
        .groupBy(URL, to_date(CREATED_AT).alias("view_date"))
        .agg(hll_sketch_agg(SESSION_ID, precision).alias("sketch"))
    )


def estimate_page_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate ``approx_sessions`` per URL and ``period`` (a month or ``all``)."""
    monthly_sketches = daily_sketches.groupBy(
        URL, month_of("view_date").alias("month")
    ).agg(hll_union_agg("sketch").alias("sketch"))
    return (
        monthly_sketches.withColumn(
            "period", explode(array(month_label("month"), lit("all")))
        )
        .groupBy(URL, "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_sessions"))
    )


def estimate_monthly_funnel(
    views: DataFrame, steps: Sequence[Step], precision: int = PRECISION
) -> DataFrame:
    """Estimate ``approx_sessions`` per view month and ``step_no``, where step 0 is any view."""
    conditions = [lit(True), *(step.is_met() for step in steps)]
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(when(condition, col(SESSION_ID)), precision))
        for condition in conditions
    ]
    return (
        drop_null_session_ids(views)
        .groupBy(month_of(CREATED_AT).alias("month"))
        .agg(array(*estimates).alias("estimates"))
        .select(
            month_label("month").alias("years_months"),
            posexplode("estimates").alias("step_no", "approx_sessions"),
        )
        .filter(col("approx_sessions") > 0)
    )


def estimate_session_quantiles(
    sessions: DataFrame,
    views: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate session ``depth`` and ``duration_seconds`` percentiles per group and ``pct``.

    Each result is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = [pct / 100 for pct in percentiles]
    return (
        aggregate_by_session(views, measures.page_count(), measures.duration_seconds())
        .join(deduplicate_sessions(sessions, *group_cols), SESSION_ID)
        .groupBy(*group_cols)
        .agg(
            lit(list(percentiles)).alias("pct"),
            count("*").alias("sessions"),
            percentile_approx("page_count", quantiles, accuracy).alias("depth"),
            percentile_approx("duration_seconds", quantiles, accuracy).alias(
                "duration_seconds"
            ),
        )
        .select(
            *group_cols,
            "sessions",
            inline(arrays_zip("pct", "depth", "duration_seconds")),
        )
        .select(*group_cols, "pct", "sessions", "depth", "duration_seconds")
    )


def find_heavy_hitter_pages(views: DataFrame, min_share: float) -> DataFrame:
    """Find URLs with at least ``min_share`` of the raw rows with a non-null URL, in a single pass.

    Each task keeps a fixed-size frequent-items sketch, so the long tail is never shuffled. The
    sketch is sized to keep the error in ``approx_views`` below a quarter of the threshold: there
    are no false negatives, and no URL below half of ``min_share`` is reported.
    """
    share_cutoff = 0.75 * min_share
    top_k = lit(math.ceil(1 / share_cutoff))
    max_tracked = lit(math.ceil(16 / min_share))
    top_urls = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        views.filter(isnotnull(URL))
        .groupBy((spark_partition_id() % _MERGE_TASKS).alias("merging_task"))
        .agg(
            call_function("approx_top_k_accumulate", col(URL), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("total_views"),
        )
        # Group by a constant, or empty partitions would emit empty sketches, which fails in Spark.
        .groupBy(lit("all").alias("everything"))
        .agg(
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("total_views").alias("total_views"),
        )
        .select(inline(top_urls).alias(URL, "approx_views"), "total_views")
        .filter(col("approx_views") >= share_cutoff * col("total_views"))
    )
