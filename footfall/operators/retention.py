"""Data retention: roll up expired views into daily view, entry and bounce totals per page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, date_sub, to_date

from footfall.columns import CREATED_AT, URL, VIEW_ID
from footfall.functions import measures
from footfall.operators.cohorts import aggregate_by_session
from footfall.operators.skew import join_sessions
from footfall.sources.scratch import materialise


def split_by_age(views: DataFrame, retention_days: int) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated retained views and expired view totals per ``view_date`` and URL.

    The cutoff is midnight ``retention_days`` days before the latest view. A session expires as a
    whole once all its views precede the cutoff; a view without a session uses its own timestamp.
    """
    cutoff = views.agg(date_sub(to_date(F.max(CREATED_AT)), retention_days)).scalar()
    sessions = aggregate_by_session(
        views, measures.last_seen(), measures.first_view_id(), measures.bounced()
    )
    flagged_views = join_sessions(views, sessions, "left").select(
        *views.columns,
        (to_date(coalesce("last_seen", CREATED_AT)) < cutoff).alias("expired"),
        (col(VIEW_ID) == col("min_pageview_id")).alias("is_entry"),
        "bounced",
    )
    flagged_views = materialise(flagged_views.distinct(), "judged-views")
    expired_totals = (
        flagged_views.filter("expired")
        .groupBy(to_date(CREATED_AT).alias("view_date"), URL)
        .agg(
            count("*").alias("expired_views"),
            count_if("is_entry").alias("expired_entries"),
            count_if("bounced").alias("expired_bounces"),
        )
    )
    return flagged_views.filter(~col("expired")).select(views.columns), expired_totals
