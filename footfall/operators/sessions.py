"""Session-level fact table and deterministic session sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, shiftrightunsigned, xxhash64

from footfall.columns import CAMPAIGN, CREATED_AT, DEVICE, SESSION_ID, SOURCE
from footfall.functions import measures
from footfall.functions.steps import Step
from footfall.operators.cohorts import aggregate_by_session, deduplicate_sessions
from footfall.operators.conversion import with_orders
from footfall.operators.traffic import session_depth


def session_facts(
    sessions: DataFrame, views: DataFrame, orders: DataFrame, steps: Sequence[Step]
) -> DataFrame:
    """Build one row per session: source, landing and exit page, depth, funnel progress and orders.

    Only depth requires deduplication. It is computed separately to avoid shuffling a URL per view.
    """
    session_metrics = aggregate_by_session(
        views,
        measures.landing_page(),
        measures.exit_page(),
        measures.duration_seconds(),
        measures.furthest_step(steps),
    )
    attributes = [CREATED_AT, SOURCE, CAMPAIGN, DEVICE]
    facts = (
        deduplicate_sessions(sessions, *attributes)
        .join(session_metrics, SESSION_ID, "left")
        .join(session_depth(views), SESSION_ID, "left")
        .fillna({"page_count": 0, "furthest_step": 0})
        .select(
            SESSION_ID,
            *attributes,
            "landing_page",
            "exit_page",
            "page_count",
            (col("page_count") == 1).alias("bounced"),
            "duration_seconds",
            "furthest_step",
        )
    )
    return with_orders(facts, orders)


def is_in_sample(fraction: float, seed: int = 0) -> Column:
    """Return a predicate that selects a hash-based sample of sessions.

    Membership depends only on the session id and the seed, so tables can be filtered independently,
    late-arriving rows are sampled consistently, and a larger sample contains every smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie from 0 to 1, not {fraction}")
    session_hash = shiftrightunsigned(xxhash64(lit(seed), SESSION_ID), 11)
    return isnotnull(SESSION_ID) & (session_hash < round(fraction * 2**53))
