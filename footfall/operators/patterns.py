"""Frequent page sequence mining, extending prefixes one page at a time as in PrefixSpan.

For short sessions, only the route suffix after a prefix matters, so sessions with the same suffix
are aggregated into one row. Spark's PrefixSpan requires each session as a single array, which a
monitoring bot's session is too large for. Long sessions therefore stay as one row per view, with
a match for each sequence: the earliest view at which the session completes that sequence.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    array_position,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    nvl,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from footfall.columns import SESSION_ID, URL, VIEW_ID
from footfall.operators.cohorts import aggregate_by_session, drop_null_session_ids
from footfall.operators.lookup import lookup
from footfall.operators.navigation import filter_valid_views
from footfall.operators.skew import find_sessions_with_min_rows
from footfall.sources.scratch import create_literal_table, materialise

LONG_SESSION_VIEWS = 1_000

_COUNT_COLUMNS = ("sessions", "buying_sessions")


def mine_frequent_sequences(
    views: DataFrame, orders: DataFrame, min_share: float = 0.01, min_sessions: int = 20
) -> DataFrame:
    """Find sequences of two or more ``pages`` that meet the minimum support, allowing gaps.

    Each row has ``sessions``, ``buying_sessions`` and ``session_share``. There is no length limit.
    """
    valid_views = filter_valid_views(views).select(SESSION_ID, VIEW_ID, URL)
    total_sessions = valid_views.select(SESSION_ID).distinct().count()
    min_support = max(
        min_sessions, math.ceil(total_sessions * Fraction(str(min_share)))
    )
    page_support = valid_views.groupBy(URL).agg(
        count_distinct(SESSION_ID).alias("sessions")
    )
    frequent_pages = page_support.filter(col("sessions") >= min_support).select(
        URL, _numbered("page")
    )
    frequent_pages = materialise(frequent_pages, "common-pages")
    suffixes, long_session_views = _build_sequence_inputs(
        lookup(valid_views, frequent_pages, URL, VIEW_ID).drop(URL), orders
    )

    empty_prefix = lit(0).cast("bigint").alias("prefix")
    prefixes = create_literal_table(
        views.sparkSession, [(0, [])], "prefix bigint, pages array<string>"
    )
    suffixes = suffixes.select(empty_prefix, "*")
    matches = long_session_views.groupBy("page", SESSION_ID, *_COUNT_COLUMNS).agg(
        F.min("place").alias("end")
    )
    matches = materialise(matches.select(empty_prefix, "*"), "matches")
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    results = []
    while True:
        extensions = suffixes.withColumn("page", explode(array_distinct("rest")))
        candidates = extensions.unionByName(matches, allowMissingColumns=True).groupBy(
            "prefix", "page"
        )
        frequent_sequences = _decode_sequences(
            candidates.agg(*sum_exprs).filter(col("sessions") >= min_support),
            prefixes,
            frequent_pages,
        )
        results.append(
            frequent_sequences.select("pages", *_COUNT_COLUMNS).filter(
                size("pages") > 1
            )
        )
        if frequent_sequences.isEmpty():
            share = try_divide("sessions", lit(total_sessions))
            return reduce(DataFrame.union, results).withColumn("session_share", share)

        prefixes = frequent_sequences.select(col("id").alias("prefix"), "pages")
        suffix_start = array_position("rest", col("page")).cast("int") + 1
        suffixes = _advance_prefixes(
            extensions, frequent_sequences, spread="rest"
        ).filter(suffix_start <= size("rest"))
        suffixes = suffixes.groupBy(
            "prefix", F.slice("rest", suffix_start, size("rest")).alias("rest")
        )
        suffixes = materialise(suffixes.agg(*sum_exprs), "rests")
        matches = _advance_prefixes(
            matches, frequent_sequences, spread=SESSION_ID
        ).drop("page")
        matches = materialise(_extend_matches(matches, long_session_views), "matches")


def _numbered(name: str) -> Column:
    """Return a unique row id column for a DataFrame that is about to be materialised."""
    return monotonically_increasing_id().alias(name)


def _build_sequence_inputs(
    views: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return distinct short-session routes (``rest``) and long-session views indexed by ``place``."""
    buying_sessions = (
        drop_null_session_ids(orders)
        .select(SESSION_ID, lit(1).alias("bought"))
        .distinct()
    )
    long_sessions = find_sessions_with_min_rows(views, LONG_SESSION_VIEWS)
    route = sort_array(collect_set(struct(VIEW_ID, "page")))["page"].alias("rest")
    short_routes = (
        aggregate_by_session(
            long_sessions.outside(views).repartition(SESSION_ID), route
        )
        .join(buying_sessions, SESSION_ID, "left")
        .groupBy("rest")
        .agg(count("*"), count("bought"))
        .toDF("rest", *_COUNT_COLUMNS)
    )
    long_buying_sessions = materialise(long_sessions.inside(buying_sessions), "buyers")
    long_session_views = (
        lookup(
            long_sessions.inside(views),
            long_buying_sessions,
            SESSION_ID,
            VIEW_ID,
            how="left",
        )
        .select(SESSION_ID, lit(1), nvl("bought", lit(0)), VIEW_ID, "page")
        .toDF(SESSION_ID, *_COUNT_COLUMNS, "place", "page")
    )
    return materialise(short_routes, "routes"), materialise(
        long_session_views, "long-routes"
    )


def _decode_sequences(
    counts: DataFrame, prefixes: DataFrame, frequent_pages: DataFrame
) -> DataFrame:
    """Assign an ``id`` to each (prefix, page) ``step`` and decode its ``pages`` to URLs."""
    decoded = lookup(lookup(counts, prefixes, "prefix"), frequent_pages, "page")
    pages = array_append("pages", col(URL)).alias("pages")
    step = struct("prefix", "page").alias("step")
    return materialise(
        decoded.select(step, _numbered("id"), pages, *_COUNT_COLUMNS), "sequences"
    )


def _advance_prefixes(
    rows: DataFrame, frequent_sequences: DataFrame, spread: str
) -> DataFrame:
    """Keep rows whose prefix and page form a frequent sequence, using its id as the new prefix."""
    rows = rows.withColumn("step", struct("prefix", "page")).drop("prefix")
    prefix_ids = frequent_sequences.select("step", col("id").alias("prefix"))
    return lookup(rows, prefix_ids, "step", spread).drop("step")


def _extend_matches(matches: DataFrame, views: DataFrame) -> DataFrame:
    """Extend each match with the first subsequent view of each page.

    Views are first reduced to the earliest per page between consecutive match end positions, so
    the join does not grow as session length times the number of sequences.
    """
    match_ends = aggregate_by_session(
        matches, collect_set("end").alias("ends"), F.max("end").alias("last_end")
    )
    previous_end = array_max(F.filter("ends", lambda end: end < col("place")))
    interval_start = when(col("last_end") < col("place"), col("last_end")).otherwise(
        previous_end
    )
    first_views = (
        lookup(views, materialise(match_ends, "ends"), SESSION_ID, spread="place")
        .groupBy(SESSION_ID, interval_start.alias("after"), "page")
        .agg(F.min("place").alias("place"))
    )
    return (
        matches.join(first_views, SESSION_ID)
        .filter(col("place") > col("end"))
        .groupBy("prefix", "page", SESSION_ID, *_COUNT_COLUMNS)
        .agg(F.min("place").alias("end"))
    )
