"""Time series metrics. Windows run over days or months, so the date range bounds their size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    explode,
    first,
    get,
    greatest,
    lit,
    month,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    to_date,
    weekday,
    when,
    year,
)

from footfall.columns import CREATED_AT, SESSION_ID
from footfall.functions.ratios import FRACTION
from footfall.operators.cohorts import deduplicate_sessions
from footfall.operators.conversion import compute_conversion, order_totals

DAY = "session_date"


def count_daily_sessions(sessions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``sessions`` per group and ``session_date``, omitting dates with no sessions."""
    return (
        deduplicate_sessions(sessions, *group_cols, to_date(CREATED_AT).alias(DAY))
        .groupBy(*group_cols, DAY)
        .agg(count("*").alias("sessions"))
    )


def fill_missing_dates(
    daily: DataFrame, sessions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Zero-fill each group's missing dates across the full date range of ``sessions``."""
    date_range = sequence(to_date(F.min(CREATED_AT)), to_date(F.max(CREATED_AT)))
    date_spine = (
        sessions.select(*group_cols)
        .distinct()
        .withColumn("days", sessions.agg(date_range).scalar())
    )
    count_cols = [name for name in daily.columns if name not in (*group_cols, DAY)]
    return (
        date_spine.select(
            *group_cols,
            explode("days").alias(DAY),
            *(lit(0).alias(c) for c in count_cols),
        )
        .unionByName(daily)
        .groupBy(*group_cols, DAY)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def compute_rolling_conversion(
    sessions: DataFrame, orders: DataFrame, group_cols: Sequence[str], days: int
) -> DataFrame:
    """Compute zero-filled daily sessions and orders, with rolling sums and conversion rate."""
    daily = compute_conversion(
        sessions, orders, [*group_cols, to_date(CREATED_AT).alias(DAY)]
    )
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(DAY)
        .rowsBetween(1 - days, Window.currentRow)
    )
    rolling_sessions_col = f"sessions_{days}d"
    rolling_orders_col = f"orders_{days}d"
    return (
        fill_missing_dates(
            daily.select(*group_cols, DAY, "sessions", "order_count"),
            sessions,
            group_cols,
        )
        .withColumn(rolling_sessions_col, F.sum("sessions").over(window))
        .withColumn(rolling_orders_col, F.sum("order_count").over(window))
        .withColumn(f"cvr_{days}d", FRACTION(rolling_orders_col, rolling_sessions_col))
    )


def detect_traffic_anomalies(
    sessions: DataFrame,
    group_cols: Sequence[str],
    lookback_weeks: int = 8,
    min_change: float = 0.5,
    min_sigmas: float = 3.0,
) -> DataFrame:
    """Find the days on which a group's session count deviates from ``expected_sessions``.

    The baseline is the same-weekday median over the previous ``lookback_weeks``; days with less
    history are skipped. The deviation must exceed both ``min_change`` as a fraction of the baseline
    and ``min_sigmas`` standard deviations of Poisson noise.
    """
    weekday_window = (
        Window.partitionBy(*group_cols, weekday(DAY))
        .orderBy(DAY)
        .rowsBetween(-lookback_weeks, -1)
    )
    median = (
        get("history", (lookback_weeks - 1) // 2) + get("history", lookback_weeks // 2)
    ) / 2
    expected = col("expected_sessions")
    deviation = col("sessions") - expected
    return (
        fill_missing_dates(
            count_daily_sessions(sessions, group_cols), sessions, group_cols
        )
        .withColumn(
            "history", sort_array(collect_list("sessions").over(weekday_window))
        )
        .filter(size("history") == lookback_weeks)
        .withColumn("expected_sessions", median)
        .filter(
            F.abs(deviation)
            > greatest(min_change * expected, min_sigmas * sqrt(expected + 1))
        )
        .withColumn("direction", when(deviation > 0, "up").otherwise("down"))
        .drop("history")
    )


def decompose_monthly_change(
    monthly: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Decompose the monthly conversion rate ``change`` into ``rate_effect`` and ``mix_effect``.

    ``monthly`` is a conversion trend by month and segment. The rate effect is the change in orders
    per session within segments that had traffic in both months, weighted by their mean share. The
    mix effect is the remainder, caused by traffic shifting between segments. All three columns are
    null if the previous month had no sessions.
    """
    month_index = year("period") * 12 + month("period")
    prev_month_window = Window.orderBy(month_index).rangeBetween(-1, -1)
    segment_prev_month_window = prev_month_window.partitionBy(*segment_cols)
    rate = col("order_count") / col("sessions")
    monthly_totals = (
        monthly.withColumn("gain", rate - first(rate).over(segment_prev_month_window))
        .withColumn(
            "earlier_sessions", first("sessions").over(segment_prev_month_window)
        )
        .groupBy("period")
        .agg(
            F.sum("sessions").alias("sessions"),
            (F.sum("order_count") / F.sum("sessions")).alias("cvr"),
            F.sum(col("gain") * col("sessions")).alias("gain_now"),
            F.sum(col("gain") * col("earlier_sessions")).alias("gain_before"),
        )
        .fillna({"gain_now": 0.0, "gain_before": 0.0})
    )
    previous = first(struct("sessions", "cvr")).over(prev_month_window)
    weighted_delta_sum = (
        col("gain_now") / col("sessions") + col("gain_before") / previous["sessions"]
    )
    change = col("cvr") - previous["cvr"]
    return monthly_totals.select(
        "period",
        "sessions",
        "cvr",
        change.alias("change"),
        (weighted_delta_sum / 2).alias("rate_effect"),
        (change - weighted_delta_sum / 2).alias("mix_effect"),
    )


def compute_order_delays(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by ``delay_days`` between the session date and the order date.

    ``share_so_far`` is the cumulative share of orders with a known session, through that day.
    """
    daily_orders = order_totals(
        orders.withColumn("day", to_date(CREATED_AT)), [SESSION_ID, "day"]
    )
    running_total = F.sum("order_count").over(Window.orderBy("delay_days"))
    return (
        daily_orders.join(deduplicate_sessions(sessions, CREATED_AT), SESSION_ID)
        .groupBy(datediff("day", to_date(CREATED_AT)).alias("delay_days"))
        .agg(*(F.sum(name).alias(name) for name in ("order_count", "revenue_cents")))
        .withColumn(
            "share_so_far",
            running_total / F.sum("order_count").over(Window.partitionBy()),
        )
    )
