"""Funnel metrics for steps defined in code.

Steps are evaluated independently: a session reaches a step by viewing it at any time, regardless
of its other views. Counts can therefore increase along the funnel, and a step rate can exceed 100%.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from footfall.columns import CREATED_AT, SESSION_ID, URL
from footfall.functions import measures
from footfall.functions.base import ColumnOrName, total
from footfall.functions.calendar import whole_seconds_between
from footfall.functions.ratios import PERCENT, Ratio
from footfall.functions.steps import Step, matches_any_step
from footfall.operators.cohorts import (
    prefilter_by_cohort,
    aggregate_by_session,
    deduplicate_sessions,
)
from footfall.operators.ranking import compute_exact_percentiles


def build_funnel_flags(
    views: DataFrame,
    steps: Sequence[Step],
    cohort: DataFrame | None = None,
    urls: Sequence[str] | None = None,
) -> DataFrame:
    """Build a 0/1 flag per step for each session, using only views of ``urls`` if provided."""
    views = prefilter_by_cohort(views, cohort)
    if urls is not None:
        views = views.filter(col(URL).isin(*urls))
    return aggregate_by_session(views, *measures.step_flags(steps), cohort=cohort)


def funnel_counts(
    flags: DataFrame, steps: Sequence[Step], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``total_sessions`` and sessions per step, returning one row if ``by`` is empty."""
    return flags.groupBy(*by).agg(
        count("*").alias("total_sessions"),
        *(total(step.flag_column).alias(step.count_column) for step in steps),
    )


def with_funnel_rates(
    counts: DataFrame, steps: Sequence[Step], ratio: Ratio = PERCENT
) -> DataFrame:
    """Add each step's conversion rate from the previous step (from all sessions for the first)."""
    denominators = ["total_sessions", *(step.count_column for step in steps)]
    return counts.withColumns(
        {
            step.rate_column: ratio(step.count_column, denominator)
            for step, denominator in zip(steps, denominators)
        }
    )


def compute_funnel_step_metrics(
    flags: DataFrame,
    flag_columns: Sequence[str],
    by: Sequence[str],
    ratio: Ratio = PERCENT,
) -> DataFrame:
    """Compute funnel metrics from arbitrary 0/1 columns, with one row per group and ``step_no``.

    Each row has the group's ``total_sessions``, the step's ``reached_sessions`` and ``step_rate``.
    """
    counts_array = array(count("*"), *map(total, flag_columns))
    counts = flags.groupBy(*by).agg(counts_array.alias("counts"))
    step_count = get("counts", "step_no")
    previous_count = get("counts", col("step_no") - 1)
    step_numbers = sequence(lit(1), lit(len(flag_columns)))
    return counts.withColumn("step_no", explode(step_numbers)).select(
        *by,
        "step_no",
        get("counts", 0).alias("total_sessions"),
        step_count.alias("reached_sessions"),
        ratio(step_count, previous_count).alias("step_rate"),
    )


def compute_funnel_dropoff(
    views: DataFrame,
    sessions: DataFrame,
    steps: Sequence[Step],
    by: Sequence[ColumnOrName],
    ratio: Ratio = PERCENT,
) -> DataFrame:
    """Count ``sessions`` per group and ``furthest_step``, with their ``share`` of the group."""
    session_groups = deduplicate_sessions(sessions, *by)
    group_keys = session_groups.columns[1:]
    return (
        aggregate_by_session(views, measures.furthest_step(steps))
        .join(session_groups, SESSION_ID)
        .groupBy(*group_keys, "furthest_step")
        .agg(count("*").alias("sessions"))
        .withColumn(
            "share",
            ratio("sessions", F.sum("sessions").over(Window.partitionBy(*group_keys))),
        )
    )


def compute_step_durations(
    views: DataFrame, sessions: DataFrame, steps: Sequence[Step], by: Sequence[str]
) -> DataFrame:
    """Compute exact ``median_seconds`` and ``p90_seconds`` between consecutive steps, per group.

    A session reaches a step at its earliest view of that step. ``sessions`` counts the sessions
    that reached both steps in order.
    """
    step_timestamps = aggregate_by_session(
        views.filter(matches_any_step(steps)),
        *(
            F.min(when(step.is_met(), col(CREATED_AT))).alias(step.name)
            for step in steps
        ),
    )
    duration_structs = [
        struct(
            lit(step_no).alias("step_no"),
            whole_seconds_between(previous_step.name, current_step.name).alias("wait"),
        )
        for step_no, (previous_step, current_step) in enumerate(
            pairwise(steps), start=2
        )
    ]
    valid_durations = (
        step_timestamps.join(deduplicate_sessions(sessions, *by), SESSION_ID)
        .select(*by, inline(array(*duration_structs)))
        .filter(col("wait") >= 0)
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    duration_stats = compute_exact_percentiles(
        valid_durations, [*by, "step_no"], "wait", percentiles
    )
    return duration_stats.withColumnRenamed("size", "sessions")
