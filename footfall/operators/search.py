"""Site search term extraction and outcome metrics."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    substr,
    translate,
    trim,
    when,
)

from footfall.columns import CREATED_AT, SESSION_ID, URL, VIEW_ID
from footfall.operators.cohorts import aggregate_by_session
from footfall.operators.navigation import filter_valid_views
from footfall.operators.sequence import with_next_view
from footfall.operators.skew import join_sessions
from footfall.sources.scratch import materialise


def extract_search_term(url: Column, prefix: str) -> Column:
    """Extract the search term after ``prefix``, or null if it is missing or empty.

    Replaces ``+`` with spaces, lowercases ASCII letters only and trims the result.
    """
    query = regexp_extract(substr(url, lit(len(prefix) + 1)), "^[^&?#/]*", 0)
    term = trim(
        translate(query, f"+{string.ascii_uppercase}", f" {string.ascii_lowercase}")
    )
    return when(url.startswith(prefix) & (term != ""), term)


def compute_search_outcomes(
    views: DataFrame, orders: DataFrame, prefix: str
) -> DataFrame:
    """Count ``searches``, ``sessions`` and their outcomes per ``search_term``.

    ``exits`` counts searches that were the session's last view by id, and ``refinements`` those
    immediately followed by a search for a different term. ``buying_sessions`` counts sessions with
    an order at or after the time of the search.
    """
    term = extract_search_term(col(URL), prefix).alias("search_term")
    valid_views = filter_valid_views(views).select(
        SESSION_ID, VIEW_ID, CREATED_AT, term
    )
    session_searches = (
        with_next_view(valid_views, [VIEW_ID])
        .filter(isnotnull("search_term"))
        .groupBy(SESSION_ID, "search_term")
        .agg(
            count("*").alias("searches"),
            count_if(isnull(f"next_{VIEW_ID}")).alias("exits"),
            count_if(col("next_search_term") != col("search_term")).alias(
                "refinements"
            ),
            F.min(CREATED_AT).alias("first_search"),
        )
    )
    last_orders = aggregate_by_session(orders, F.max(CREATED_AT).alias("last_order"))
    return (
        join_sessions(materialise(session_searches, "searches"), last_orders, "left")
        .groupBy("search_term")
        .agg(
            F.sum("searches").alias("searches"),
            count("*").alias("sessions"),
            F.sum("exits").alias("exits"),
            F.sum("refinements").alias("refinements"),
            count_if(col("last_order") >= col("first_search")).alias("buying_sessions"),
        )
    )
