"""Data quality checks on the exports: row validation, consistency, tracking gaps and crawlers."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    make_dt_interval,
    min_by,
    row_number,
    stack,
    struct,
    to_date,
    when,
)

from footfall.columns import (
    CAMPAIGN,
    CREATED_AT,
    DEVICE,
    ORDER_ID,
    SESSION_ID,
    SOURCE,
    URL,
    VIEW_ID,
)
from footfall.functions import measures
from footfall.functions.calendar import time_bucket_index
from footfall.functions.ratios import FRACTION
from footfall.functions.steps import Step
from footfall.functions.urls import normalize_path
from footfall.operators.cohorts import (
    aggregate_by_session,
    deduplicate_sessions,
    drop_null_session_ids,
)
from footfall.operators.conversion import order_totals, with_orders
from footfall.operators.skew import (
    SessionSet,
    flag_rare_sessions,
    join_sessions,
    deduplicate_hot_keys,
    find_sessions_with_min_rows,
)
from footfall.operators.traffic import session_depth
from footfall.sources.scratch import materialise


def validate_rows(
    df: DataFrame,
    sessions: DataFrame | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count and a ``fault`` code that is null if valid.

    If ``sessions`` is provided, views and orders can fail with ``no_session`` or
    ``unknown_session``. These take precedence over ``no_url``, which marks a null or empty URL.
    The first column must be the id. ``arrange`` may repartition the rows by some of their columns,
    in which case that is their only shuffle.
    """
    columns = df.columns
    annotated = deduplicate_hot_keys(df, columns[0])
    fault_exprs = []
    if sessions is not None:
        referenced_sessions = deduplicate_sessions(drop_null_session_ids(df))
        unknown_sessions = referenced_sessions.join(
            deduplicate_sessions(sessions), SESSION_ID, "left_anti"
        )
        annotated = flag_rare_sessions(
            annotated, materialise(unknown_sessions, "unknown-sessions"), "unknown"
        )
        fault_exprs.append(when(isnull(SESSION_ID), "no_session"))
        fault_exprs.append(when(col("unknown"), "unknown_session"))
    if URL in columns:
        fault_exprs.append(when(isnull(URL) | (col(URL) == ""), "no_url"))
    fault = coalesce(*fault_exprs, lit(None).cast("string"))
    dedup_window = Window.partitionBy(*columns).orderBy("copies")
    unbounded_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        arrange(annotated)
        .withColumns(
            {
                "copy": row_number().over(dedup_window),
                "total": F.sum("copies").over(unbounded_window),
            }
        )
        .filter(col("copy") == 1)
        .select(*columns, fault.alias("fault"), col("total").alias("copies"))
    )


def run_quality_checks(
    sessions: DataFrame,
    views: DataFrame,
    orders: DataFrame,
    allowed_devices: Sequence[str],
) -> DataFrame:
    """Return the ``checked`` and ``failed`` record counts per ``check_name``.

    The checks verify assumptions that the reports rely on. As in the reports, views and orders
    from unknown sessions are ignored.
    """
    # Select the highest view id among the views tied for the earliest timestamp.
    max_id_at_start = min_by(VIEW_ID, struct(CREATED_AT, bitwise_not(VIEW_ID)))
    landings = aggregate_by_session(
        views, (max_id_at_start != F.min(VIEW_ID)).alias("unclear")
    )
    session_flags = deduplicate_sessions(
        sessions,
        (isnull(DEVICE) | ~col(DEVICE).isin(*allowed_devices)).alias("odd_device"),
        (isnull(SOURCE) != isnull(CAMPAIGN)).alias("half_tagged"),
    )
    failure_conditions = {
        "no_view": isnull("unclear"),
        "several_orders": col("order_count") >= 2,
        "odd_device": col("odd_device"),
        "half_tagged": col("half_tagged"),
        "landing_unclear": col("unclear"),
    }
    session_checks = (
        with_orders(session_flags.join(landings, SESSION_ID, "left"), orders)
        .agg(
            F.count("*").alias("checked"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
        .unpivot("checked", list(failure_conditions), "check_name", "failed")
    )
    return (
        _check_not_before_session("view_before_session", views, VIEW_ID, sessions)
        .union(
            _check_not_before_session(
                "order_before_session", orders, ORDER_ID, sessions
            )
        )
        .unionByName(session_checks)
    )


def _check_not_before_session(
    check_name: str, df: DataFrame, id_column: str, sessions: DataFrame
) -> DataFrame:
    session_starts = deduplicate_sessions(
        sessions, col(CREATED_AT).alias("session_start")
    )
    return (
        join_sessions(df.select(SESSION_ID, id_column, CREATED_AT), session_starts)
        .select(id_column, (col(CREATED_AT) < col("session_start")).alias("early"))
        .distinct()
        .agg(
            lit(check_name).alias("check_name"),
            F.count("*").alias("checked"),
            count_if("early").alias("failed"),
        )
    )


def find_tracking_gaps(
    views: DataFrame, orders: DataFrame, confirmation_url: str
) -> DataFrame:
    """Find sessions with a confirmation view but no order, or an order but no confirmation view."""
    confirmations = session_depth(views.filter(col(URL) == confirmation_url))
    return (
        confirmations.join(order_totals(orders), SESSION_ID, "full")
        .filter(isnull("page_count") | isnull("order_count"))
        .select(
            SESSION_ID,
            when(isnull("order_count"), "no_order")
            .otherwise("no_thankyou")
            .alias("gap_kind"),
            coalesce("page_count", lit(0)).alias("thankyou_views"),
            coalesce("order_count", lit(0)).alias("order_count"),
        )
    )


def compute_peak_views(views: DataFrame, span_seconds: int) -> DataFrame:
    """Compute each session's ``page_count`` and ``peak`` view count over a sliding time window.

    A view adds 1 at its timestamp and subtracts 1 after ``span_seconds``, so the peak is the
    maximum running sum of these deltas. Each time interval is summarised by its net ``change`` and
    its ``peak`` relative to its starting count. Timestamps are rolled up by second, then by day,
    then by session, so the size of every group is bounded by the time granularity.
    """
    expiry = col(CREATED_AT) + make_dt_interval(secs=lit(span_seconds))
    count = col("page_count")
    zero = lit(0).cast("bigint")
    intervals = (
        drop_null_session_ids(views)
        .groupBy(SESSION_ID, CREATED_AT)
        .agg(measures.page_count())
        .select(
            SESSION_ID, stack(lit(2), CREATED_AT, count, count, expiry, -count, zero)
        )
        .toDF(SESSION_ID, "time", "change", "page_count")
        .withColumn("peak", col("change"))
    )
    for bucket in (time_bucket_index("time", seconds=1), to_date("time"), lit(0)):
        # At equal timestamps, expirations sort before new views.
        running_window = Window.partitionBy(SESSION_ID, "wider").orderBy(
            "time", "change"
        )
        starting_count = F.sum("change").over(running_window) - col("change")
        intervals = (
            intervals.withColumn("wider", bucket)
            .withColumn("peak", starting_count + col("peak"))
            .groupBy(SESSION_ID, "wider")
            .agg(
                F.min("time").alias("time"),
                F.sum("change").alias("change"),
                F.sum("page_count").alias("page_count"),
                F.max("peak").alias("peak"),
            )
        )
    return intervals.select(SESSION_ID, "page_count", "peak")


def detect_crawler_sessions(
    views: DataFrame, min_per_minute: int = 20, min_pages: int = 200
) -> DataFrame:
    """Detect crawler sessions by their peak views per minute or total view count.

    A cheap row count filters out nearly all sessions before any views are sorted.
    """
    views = drop_null_session_ids(views)
    candidate_views = find_sessions_with_min_rows(
        views, min(min_per_minute, min_pages)
    ).inside(views)
    distinct_page_counts = aggregate_by_session(
        candidate_views, count_distinct(URL).alias("distinct_pages")
    )
    return (
        compute_peak_views(candidate_views, span_seconds=60)
        .filter((col("peak") >= min_per_minute) | (col("page_count") >= min_pages))
        .join(distinct_page_counts, SESSION_ID)
        .select(
            SESSION_ID,
            "page_count",
            "distinct_pages",
            col("peak").alias("peak_per_minute"),
        )
    )


def compute_crawler_impact(views: DataFrame, crawlers: DataFrame) -> DataFrame:
    """Compute ``crawler_views`` and ``crawler_share`` for each URL viewed by a crawler session."""
    return (
        SessionSet(crawlers)
        .flag(views, "by_crawler")
        .select(VIEW_ID, URL, "by_crawler")
        .distinct()
        .groupBy(URL)
        .agg(
            F.count("*").alias("view_count"),
            F.count("by_crawler").alias("crawler_views"),
        )
        .filter(col("crawler_views") > 0)
        .withColumn("crawler_share", FRACTION("crawler_views", "view_count"))
    )


def count_step_url_mismatches(views: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Count the sessions matched and missed by exact URL matching for each funnel step.

    A missed session viewed only non-canonical variants of the step's URL, such as ``/Cart/``.
    """
    path = col("path")
    flags = aggregate_by_session(
        views.withColumn("path", normalize_path(URL)),
        *measures.step_flags(steps),
        *(bool_or(path.isin(*step.urls)).alias(step.name) for step in steps),
    )
    counts = [
        struct(
            lit(step_no).alias("step_no"),
            lit(step.url).alias(URL),
            count_if(col(step.flag_column) == 1).alias("counted_sessions"),
            count_if(col(step.name) & (col(step.flag_column) == 0)).alias(
                "missed_sessions"
            ),
        )
        for step_no, step in enumerate(steps, start=1)
    ]
    return flags.agg(array(*counts).alias("counts")).select(inline("counts"))
