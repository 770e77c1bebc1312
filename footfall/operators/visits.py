"""Sessionization: split each session into visits using an inactivity timeout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from footfall.columns import CREATED_AT, SESSION_ID, VIEW_ID
from footfall.functions.calendar import seconds_between, time_bucket_index
from footfall.operators.cohorts import drop_null_session_ids
from footfall.operators.navigation import IDLE_SECONDS


def build_visit_fragments(
    views: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Compute ``visit_start``, ``visit_end`` and ``page_count`` per session and time bucket.

    Views must already be deduplicated. A bucket is no longer than the inactivity timeout, so its
    views belong to one visit. Fragments per session are bounded by elapsed time, regardless of view
    count: 17,520 per year with a 30-minute timeout.
    """
    return (
        drop_null_session_ids(views)
        .groupBy(SESSION_ID, time_bucket_index(CREATED_AT, idle_seconds).alias("slot"))
        .agg(
            F.min(CREATED_AT).alias("visit_start"),
            F.max(CREATED_AT).alias("visit_end"),
            count("*").alias("page_count"),
        )
        .drop("slot")
    )


def merge_visits(fragments: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Merge a session's fragments or visits that overlap or are at most ``idle_seconds`` apart."""
    session_window = Window.partitionBy(SESSION_ID).orderBy("visit_start", "visit_end")
    last_active = F.max("visit_end").over(
        session_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("pause", seconds_between(last_active, "visit_start"))
        .withColumn(
            "visit_no", count_if(col("pause") > idle_seconds).over(session_window)
        )
        .groupBy(SESSION_ID, "visit_no")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("page_count").alias("page_count"),
        )
        .drop("visit_no")
    )


def sessionize_views(views: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Return one row per visit, starting a new visit after a gap longer than ``idle_seconds``."""
    distinct_views = views.select(VIEW_ID, SESSION_ID, CREATED_AT).distinct()
    return merge_visits(
        build_visit_fragments(distinct_views, idle_seconds), idle_seconds
    )
