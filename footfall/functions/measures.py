"""Aggregate expressions over a session's page views.

None are affected by duplicate views. Except for ``page_count``, they need no deduplication, so
partial aggregation reduces each session to one row per task before a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, max_by, min_by

from footfall.columns import CREATED_AT, URL, VIEW_ID
from footfall.functions.base import indicator
from footfall.functions.calendar import whole_seconds_between
from footfall.functions.steps import Step, step_number


def first_view_id() -> Column:
    return F.min(VIEW_ID).alias("min_pageview_id")


def first_seen() -> Column:
    """Return the earliest timestamp. IDs follow arrival order, so the lowest ID may be later."""
    return F.min(CREATED_AT).alias("first_seen")


def last_seen() -> Column:
    return F.max(CREATED_AT).alias("last_seen")


def landing_page() -> Column:
    """Return the URL of the view with the lowest ID, even if that URL is null."""
    return min_by(URL, VIEW_ID).alias("landing_page")


def exit_page() -> Column:
    """Return the URL of the view with the highest ID, even if that URL is null."""
    return max_by(URL, VIEW_ID).alias("exit_page")


def bounced() -> Column:
    """Return whether the session has exactly one distinct view."""
    return (F.min(VIEW_ID) == F.max(VIEW_ID)).alias("bounced")


def page_count() -> Column:
    """Count distinct views. Spark shuffles by (session, view ID) before the final aggregation."""
    return count_distinct(VIEW_ID).alias("page_count")


def duration_seconds() -> Column:
    return whole_seconds_between(F.min(CREATED_AT), F.max(CREATED_AT)).alias(
        "duration_seconds"
    )


def step_flags(steps: Sequence[Step]) -> list[Column]:
    """Return one flag per step: 1 if any view matches it, otherwise 0."""
    return [F.max(indicator(step.is_met())).alias(step.flag_column) for step in steps]


def steps_seen(steps: Sequence[Step]) -> Column:
    return sum(step_flags(steps), lit(0)).alias("steps_seen")


def furthest_step(steps: Sequence[Step]) -> Column:
    """Return the 1-based index of the furthest step reached, or 0 if none was reached."""
    return F.max(step_number(steps)).alias("furthest_step")
