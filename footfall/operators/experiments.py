"""A/B test analysis for page variants."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from footfall.columns import CREATED_AT, SESSION_ID, URL, VIEW_ID
from footfall.functions.base import indicator
from footfall.functions.calendar import Period
from footfall.functions.ratios import PERCENT, Ratio
from footfall.operators.cohorts import (
    aggregate_by_session,
    deduplicate_sessions,
    drop_null_session_ids,
)
from footfall.operators.conversion import order_totals, with_orders
from footfall.operators.skew import broadcast_if_small

ARMS = ("control", "variant")


def get_variant_exposures(
    views: DataFrame,
    variants: Mapping[str, int | str],
    goal_url: str,
    exposure_filter: Column | None = None,
) -> DataFrame:
    """Return one row per session and ``variant`` it was exposed to, with a 0/1 ``reached_goal``.

    ``variants`` maps URLs to labels. ``exposure_filter`` restricts which views count as exposures;
    goal views count regardless of when they occurred.
    """
    is_exposure = col(URL).isin(*variants)
    if exposure_filter is not None:
        is_exposure &= exposure_filter
    is_goal = col(URL) == goal_url
    exposed_variants = [
        when(bool_or(col("exposes") & (col(URL) == url)), label)
        for url, label in variants.items()
    ]
    return aggregate_by_session(
        views.filter(is_exposure | is_goal).withColumn("exposes", is_exposure),
        array_compact(array(*exposed_variants)).alias("variants"),
        F.max(indicator(is_goal)).alias("reached_goal"),
    ).select(SESSION_ID, explode("variants").alias("variant"), "reached_goal")


def summarize_variants(exposures: DataFrame, ratio: Ratio = PERCENT) -> DataFrame:
    """Compute ``total_sessions``, ``completed_sessions`` and ``abandon_rate`` per variant."""
    abandoned = col("total_sessions") - col("completed_sessions")
    return (
        exposures.groupBy("variant")
        .agg(
            F.count("*").alias("total_sessions"),
            F.sum("reached_goal").alias("completed_sessions"),
        )
        .withColumn("abandon_rate", ratio(abandoned, "total_sessions"))
    )


def compute_revenue_lift(
    views: DataFrame,
    orders: DataFrame,
    old_url: str,
    new_url: str,
    test_period: Period,
    month: Period,
) -> DataFrame:
    """Compute revenue per session for each page during a test, and project the lift over a month.

    A session that viewed both pages counts in both arms. The lift is null if either arm is empty.
    """
    in_test = test_period.contains(CREATED_AT)
    in_month = month.contains(CREATED_AT)
    session_arms = aggregate_by_session(
        views.filter(col(URL).isin(old_url, new_url) & (in_test | in_month)),
        bool_or(in_test & (col(URL) == old_url)).alias("old"),
        bool_or(in_test & (col(URL) == new_url)).alias("new"),
        bool_or(in_month).alias("month"),
    )
    old_mean = avg(when(col("old"), col("revenue_cents")))
    new_mean = avg(when(col("new"), col("revenue_cents")))
    return with_orders(session_arms, orders).agg(
        count_if("old").alias("old_sessions"),
        count_if("new").alias("new_sessions"),
        old_mean.alias("old_cents_per_session"),
        new_mean.alias("new_cents_per_session"),
        (new_mean - old_mean).alias("lift_cents"),
        count_if("month").alias("month_sessions"),
        ((new_mean - old_mean) * count_if("month")).alias("month_lift_cents"),
    )


def estimate_incremental_revenue(
    landings: DataFrame,
    later_sessions: DataFrame,
    orders: DataFrame,
    old_url: str,
    new_url: str,
) -> DataFrame:
    """Estimate incremental orders and revenue by applying landing page test lift to later sessions.

    Orders are valued at the mean non-null price of the later sessions' orders.
    """
    test_cohort = landings.select(SESSION_ID, "landing_page")
    post_test_cohort = deduplicate_sessions(later_sessions, lit(True).alias("later"))

    def orders_per_session(url: str) -> Column:
        return avg(when(col("landing_page") == url, coalesce("order_count", lit(0))))

    def sum_post_test(name: str) -> Column:
        return F.sum(when(col("later"), col(name)))

    return (
        test_cohort.unionByName(post_test_cohort, allowMissingColumns=True)
        .join(order_totals(orders), SESSION_ID, "left")
        .agg(
            orders_per_session(old_url).alias("old_cvr"),
            orders_per_session(new_url).alias("new_cvr"),
            count_if("later").alias("later_sessions"),
            try_divide(
                sum_post_test("revenue_cents"), sum_post_test("priced_orders")
            ).alias("mean_price_cents"),
        )
        .withColumn(
            "extra_orders", (col("new_cvr") - col("old_cvr")) * col("later_sessions")
        )
        .withColumn(
            "extra_revenue_cents", col("extra_orders") * col("mean_price_cents")
        )
    )


def get_arm_views(views: DataFrame, tests: DataFrame) -> DataFrame:
    """Return views of tested pages within the test period, with ``test_name`` and ``arm``."""
    arms = [struct(lit(arm).alias("arm"), col(f"{arm}_url").alias(URL)) for arm in ARMS]
    tested_pages = tests.select(
        "test_name", "starts_at", "ends_at", inline(array(*arms))
    )
    return (
        drop_null_session_ids(views)
        .join(broadcast_if_small(tested_pages), URL)
        .filter(
            col(CREATED_AT).between(col("starts_at"), coalesce("ends_at", CREATED_AT))
        )
        .drop("starts_at", "ends_at")
    )


def get_goal_views(views: DataFrame, tests: DataFrame) -> DataFrame:
    """Return views of any test's goal page, with the URL column renamed to ``goal_url``."""
    renamed = drop_null_session_ids(views).withColumnRenamed(URL, "goal_url")
    return renamed.join(broadcast_if_small(tests), "goal_url", "left_semi")


def _with_last_goal(
    exposures: DataFrame, views: DataFrame, tests: DataFrame
) -> DataFrame:
    """Add ``last_goal_id``, the id of the session's last view of the test's goal page, or null."""
    last_goals = (
        get_goal_views(views, tests)
        .groupBy(SESSION_ID, "goal_url")
        .agg(F.max(VIEW_ID).alias("last_goal_id"))
    )
    goal_urls = broadcast_if_small(tests.select("test_name", "goal_url"))
    return exposures.join(goal_urls, "test_name").join(
        last_goals, [SESSION_ID, "goal_url"], "left"
    )


def _build_arm_aggregates(reached_goal: Column) -> dict[str, Column]:
    """Build session and goal count expressions for rows with a boolean column per arm."""
    counts = {}
    for arm in ARMS:
        counts[f"{arm}_sessions"] = count_if(arm)
        counts[f"{arm}_goals"] = count_if(col(arm) & reached_goal)
    return counts


def page_test_readout(views: DataFrame, tests: DataFrame) -> DataFrame:
    """Compute each test's sessions and goals per arm, its ``lift`` and the pooled ``z_score``.

    A session counts in every arm whose page it viewed, and converts if it viewed the goal page at
    any time.
    """
    exposures = (
        get_arm_views(views, tests)
        .groupBy("test_name", SESSION_ID)
        .agg(*(bool_or(col("arm") == arm).alias(arm) for arm in ARMS))
    )
    counts = _build_arm_aggregates(isnotnull("last_goal_id"))
    counts["both_sessions"] = count_if(col("control") & col("variant"))

    control = col("control_sessions")
    variant = col("variant_sessions")
    control_goals = col("control_goals")
    variant_goals = col("variant_goals")
    lift = try_divide(variant_goals, variant) - try_divide(control_goals, control)
    pooled_rate = try_divide(control_goals + variant_goals, control + variant)
    variance = pooled_rate * (1 - pooled_rate)
    standard_error = sqrt(try_divide(variance, control) + try_divide(variance, variant))
    return (
        _with_last_goal(exposures, views, tests)
        .unionByName(tests.select("test_name"), allowMissingColumns=True)
        .groupBy("test_name")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumns({"lift": lift, "z_score": try_divide(lift, standard_error)})
    )


def compute_page_test_progress(views: DataFrame, tests: DataFrame) -> DataFrame:
    """Compute cumulative counts per test and ``entry_date``, assigning arms by first exposure.

    Only goal views after a session's first exposure count. ``split_z`` measures sample ratio
    mismatch, in standard deviations from an even split.
    """
    first_control_id = F.min(when(col("arm") == "control", col(VIEW_ID)))
    exposures = (
        get_arm_views(views, tests)
        .groupBy("test_name", SESSION_ID)
        .agg(
            F.min(VIEW_ID).alias("entry_id"),
            to_date(min_by(CREATED_AT, VIEW_ID)).alias("entry_date"),
            first_control_id.eqNullSafe(F.min(VIEW_ID)).alias("control"),
        )
        .withColumn("variant", ~col("control"))
    )
    counts = _build_arm_aggregates(col("last_goal_id") > col("entry_id"))
    cumulative_window = Window.partitionBy("test_name").orderBy("entry_date")
    control = col("control_sessions")
    variant = col("variant_sessions")
    return (
        _with_last_goal(exposures, views, tests)
        .groupBy("test_name", "entry_date")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in counts})
        .withColumn("split_z", (variant - control) / sqrt(control + variant))
    )
