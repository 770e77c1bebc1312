"""Cohort filtering, session deduplication and per-session aggregation."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from footfall.columns import CREATED_AT, CREATED_DATE, SESSION_ID
from footfall.functions.base import ColumnOrName
from footfall.functions.calendar import ALL_TIME, Period
from footfall.sources.clickstream import Clickstream
from footfall.sources.pruning import build_pruning_filter


def filter_by_period(df: DataFrame, period: Period) -> DataFrame:
    """Return rows created in the period, pruning partitions if the table is partitioned by date."""
    if period == ALL_TIME:
        return df
    if CREATED_DATE in df.columns:
        df = df.filter(period.touches(CREATED_DATE))
    return df.filter(period.contains(CREATED_AT))


def filter_by_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Like ``filter_by_period``, but return rows created in any of one or more periods."""
    if CREATED_DATE in df.columns:
        df = df.filter(
            reduce(or_, [period.touches(CREATED_DATE) for period in periods])
        )
    return df.filter(reduce(or_, [period.contains(CREATED_AT) for period in periods]))


def session_cohort(
    sessions: DataFrame, period: Period = ALL_TIME, **attributes: str | None
) -> DataFrame:
    """Return sessions that started in the period and match ``attributes``; None matches null."""
    cohort = filter_by_period(sessions, period)
    for name, value in attributes.items():
        cohort = cohort.filter(isnull(name) if value is None else col(name) == value)
    return cohort


def drop_null_session_ids(df: DataFrame) -> DataFrame:
    """Drop views or orders with a null session id."""
    return df.filter(isnotnull(SESSION_ID))


def deduplicate_sessions(sessions: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per session with the given columns.

    The result is partitioned by session id, so joining on it needs no further shuffle.
    """
    return sessions.select(SESSION_ID, *columns).dropDuplicates([SESSION_ID])


def prefilter_by_cohort(df: DataFrame, cohort: DataFrame | None) -> DataFrame:
    """Prune most views or orders whose session is outside the cohort.

    This is only an optimisation: it keeps a large table's other months out of downstream shuffles.
    """
    return (
        df
        if cohort is None
        else df.filter(build_pruning_filter(cohort.select(SESSION_ID), df))
    )


def prefilter_active_sessions(clickstream: Clickstream, period: Period) -> Clickstream:
    """Prune most sessions with no view in the period. Remaining sessions keep all their rows.

    Like ``prefilter_by_cohort``, this is only an optimisation. It triggers one Spark job on a large
    dataset.
    """
    active_ids = drop_null_session_ids(
        filter_by_period(clickstream.views, period)
    ).select(SESSION_ID)
    return clickstream.where_session(
        build_pruning_filter(active_ids, clickstream.views)
    )


def aggregate_by_session(
    views: DataFrame, *measures: Column, cohort: DataFrame | None = None
) -> DataFrame:
    """Aggregate views to one row of measures per session, optionally restricted to a cohort.

    Views are aggregated before the cohort join, so long sessions cannot skew it. Spark pushes the
    join below the aggregate only when the cohort is small enough to broadcast.
    """
    summaries = drop_null_session_ids(views).groupBy(SESSION_ID).agg(*measures)
    if cohort is None:
        return summaries
    return summaries.join(deduplicate_sessions(cohort), SESSION_ID, "left_semi")
