"""Landing page and bounce metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    min_by,
    when,
)

from footfall.columns import CREATED_AT, SESSION_ID, URL, VIEW_ID
from footfall.functions import measures
from footfall.functions.base import ColumnOrName
from footfall.functions.calendar import ALL_TIME, Period
from footfall.functions.ratios import FRACTION, Ratio
from footfall.operators.cohorts import (
    filter_by_period,
    prefilter_by_cohort,
    aggregate_by_session,
    drop_null_session_ids,
)
from footfall.operators.skew import HOT_SESSION_ROWS, find_hot_sessions
from footfall.sources.scratch import materialise


def first_pageviews(
    views: DataFrame, cohort: DataFrame | None = None, period: Period = ALL_TIME
) -> DataFrame:
    """Return each session's ``min_pageview_id`` and ``first_seen`` timestamp within a period."""
    return aggregate_by_session(
        filter_by_period(views, period),
        measures.first_view_id(),
        measures.first_seen(),
        cohort=cohort,
    )


def landing_pages(
    views: DataFrame,
    cohort: DataFrame | None = None,
    period: Period = ALL_TIME,
    urls: Sequence[str] | None = None,
    with_bounces: bool = True,
) -> DataFrame:
    """Compute each session's ``landing_page``, ``first_seen`` and ``bounced`` flag in one pass.

    The landing view is the one with the lowest id in the period; the ``urls`` filter is applied
    after it is selected. A session bounced if it has exactly one view, counting views outside the
    period. If ``with_bounces`` is false, the period filter is pushed down to the scan.
    """
    if period == ALL_TIME:
        views = prefilter_by_cohort(views, cohort)
    in_period = period.contains(CREATED_AT)
    url_array = lit(list(urls or ())).cast("array<string>")
    # Encode listed URLs as array positions: unlike strings, integers aggregate without a sort.
    page = col(URL) if urls is None else array_position(url_array, col(URL)).cast("int")
    landings = aggregate_by_session(
        views if with_bounces else filter_by_period(views, period),
        min_by(page, when(in_period, col(VIEW_ID))).alias("landing_page"),
        F.min(when(in_period, col(CREATED_AT))).alias("first_seen"),
        *([measures.bounced()] if with_bounces else []),
        cohort=cohort,
    )
    if period != ALL_TIME:
        landings = landings.filter(isnotnull("first_seen"))
    if urls is None:
        return landings
    url_position = col("landing_page")
    return landings.filter(url_position > 0).withColumn(
        "landing_page", get(url_array, url_position - 1)
    )


def prefilter_landing_views(
    views: DataFrame, cohort: DataFrame, period: Period
) -> DataFrame:
    """Reduce a cohort's views to a smaller input with the same ``landing_pages`` for a period.

    Views in the period are retained. Bounce detection also depends on views outside the period, so
    each session's minimum and maximum view ids are added as rows with a null timestamp and URL.
    """
    is_active = bool_or(period.contains(CREATED_AT)).alias("active")
    view_id_bounds = array(F.min(VIEW_ID), F.max(VIEW_ID)).alias("ends")
    sessions = aggregate_by_session(
        views, view_id_bounds, is_active, cohort=cohort
    ).filter("active")
    # Materialise so both join sides use a plain shuffle, which lets AQE split skewed partitions.
    sessions = materialise(sessions, "active-sessions")
    period_views = filter_by_period(views, period).join(
        sessions, SESSION_ID, "left_semi"
    )
    boundary_ids = sessions.select(SESSION_ID, explode("ends").alias(VIEW_ID))
    return period_views.select(SESSION_ID, VIEW_ID, CREATED_AT, URL).unionByName(
        boundary_ids, allowMissingColumns=True
    )


def get_landing_pages_by_time(
    views: DataFrame, hot_session_rows: int = HOT_SESSION_ROWS
) -> DataFrame:
    """Return the views at each session's earliest timestamp, including ties.

    Spark also applies the rank limit before the shuffle, so later views are dropped early. That
    limit keeps any number of ties, so the few hot sessions are filtered by timestamp instead.
    """
    views = drop_null_session_ids(views).select(SESSION_ID, CREATED_AT, URL, VIEW_ID)
    is_hot = col(SESSION_ID).isin(find_hot_sessions(views, hot_session_rows))
    hot_views = views.filter(is_hot)
    regular_views = views.filter(~is_hot)

    rank = F.rank().over(Window.partitionBy(SESSION_ID).orderBy(CREATED_AT))
    regular_landings = (
        regular_views.withColumn("rank", rank).filter(col("rank") == 1).drop("rank")
    )
    first_timestamps = aggregate_by_session(
        hot_views, measures.first_seen().alias(CREATED_AT)
    )
    hot_landings = hot_views.join(
        broadcast(first_timestamps), [SESSION_ID, CREATED_AT], "left_semi"
    )
    landings = regular_landings.distinct().unionByName(hot_landings.distinct())
    return landings.drop(VIEW_ID).toDF(SESSION_ID, "landing_time", "landing_page")


def count_sessions_by_landing_page(
    landings: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count ``sessions`` per landing page, optionally weighting rows by the ``weight`` column."""
    session_count = count("*") if weight is None else F.sum(weight)
    return landings.groupBy("landing_page").agg(session_count.alias("sessions"))


def bounced_sessions(landings: DataFrame) -> DataFrame:
    """Return the landings of sessions with exactly one view."""
    return landings.filter("bounced").withColumn(
        "count_of_pages_viewed", lit(1).cast("bigint")
    )


def bounce_rate(
    landings: DataFrame, by: Sequence[ColumnOrName], ratio: Ratio = FRACTION
) -> DataFrame:
    """Compute ``sessions``, ``bounced_sessions`` and ``bounce_rate`` per group."""
    return (
        landings.groupBy(*by)
        .agg(
            count("*").alias("sessions"), count_if("bounced").alias("bounced_sessions")
        )
        .withColumn("bounce_rate", ratio("bounced_sessions", "sessions"))
    )
